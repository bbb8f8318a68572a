WITH tracks AS $clean_tracks FROM $encounters_of
