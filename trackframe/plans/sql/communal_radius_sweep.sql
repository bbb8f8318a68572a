SELECT ind, radius_m, cohort, count(*) AS n_nights, sum(communal)::BIGINT AS n_communal, avg(communal) AS communal_rate
FROM $communal_by_radius GROUP BY ALL
