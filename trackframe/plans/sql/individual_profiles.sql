SELECT ind, cohort, coalesce(fixed, 0) AS n_fixes, first_ts, last_ts, coalesce(ranged, 0) AS n_days, median_range_m,
       coalesce(roosted, 0) AS n_roosts, communal_rate, dist_m AS territory_dist_m
FROM individuals
LEFT JOIN (SELECT ind, count(*) AS fixed, min(ts) AS first_ts, max(ts) AS last_ts FROM $clean_tracks GROUP BY ind)
    USING (ind)
LEFT JOIN (SELECT ind, count(*) AS ranged, median(range_m) AS median_range_m FROM $daily_range GROUP BY ind) USING (ind)
LEFT JOIN (SELECT ind, count(*) AS roosted FROM $night_roosts GROUP BY ind) USING (ind)
LEFT JOIN (SELECT ind, communal_rate FROM $first_winter_roosting) USING (ind)
LEFT JOIN $territory_report USING (ind)
