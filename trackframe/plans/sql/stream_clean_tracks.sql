FROM $clean_tracks
