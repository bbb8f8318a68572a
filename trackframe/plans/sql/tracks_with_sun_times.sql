WITH moments AS $load_tracks FROM $with_sun_times
