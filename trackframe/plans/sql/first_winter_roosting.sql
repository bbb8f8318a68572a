SELECT cohort, ind, n_nights, n_communal, communal_rate FROM $communal_radius_sweep WHERE radius_m = 25
