WITH tracks AS $load_tracks FROM $sessions_of
