FROM $featurize_tracks
