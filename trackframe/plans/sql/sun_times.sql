SELECT ind, ts, dawn_s, sunrise_end_s, sunset_start_s, dusk_s FROM $tracks_with_sun_times
