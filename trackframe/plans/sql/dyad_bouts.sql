WITH marked AS (
    SELECT *, lag(hour_ts) OVER (PARTITION BY ind_a, ind_b ORDER BY hour_ts) != hour_ts - INTERVAL 1 HOUR AS breaks
    FROM $hourly_dyads
)
SELECT ind_a, ind_b, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS n_hours,
       avg(dist_m) AS mean_dist_m
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ind_a, ind_b ORDER BY hour_ts) AS bout FROM marked)
GROUP BY ind_a, ind_b, bout
