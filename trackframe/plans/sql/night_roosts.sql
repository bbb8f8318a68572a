WITH tracks AS $clean_tracks FROM $roosts_of
