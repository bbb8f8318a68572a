SELECT * EXCLUDE (radius_m) FROM $communal_by_radius WHERE radius_m = 25
