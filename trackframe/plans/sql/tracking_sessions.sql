WITH tracks AS $clean_tracks FROM $sessions_of
