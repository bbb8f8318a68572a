WITH tracks AS $featurize_tracks FROM $encounters_of
