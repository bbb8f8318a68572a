FROM $clean_tracks WHERE month(ts) >= 5
