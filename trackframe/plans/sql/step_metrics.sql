SELECT ind, ts, step_km, step_h, speed_kmh FROM $steps
