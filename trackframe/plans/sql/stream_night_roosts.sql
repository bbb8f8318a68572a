WITH tracks AS $featurize_tracks FROM $roosts_of
