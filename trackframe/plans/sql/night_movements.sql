WITH tracks AS MATERIALIZED $clean_tracks, dark AS (
    SELECT r.ind, night, t.x, t.y, sqrt((t.x - r.x) ** 2 + (t.y - r.y) ** 2) AS dist_m,
           ts < night + INTERVAL 1 DAY - to_seconds(floor(r.lon * 240)) AS early
    FROM $roosts_of r JOIN tracks t ON r.ind = t.ind AND night = (ts - INTERVAL 12 HOUR)::DATE AND t.sunpos = 'night'
)
SELECT ind, night, count(*) FILTER (early) AS n_early, count(*) FILTER (NOT early) AS n_late,
       min(dist_m) AS nearest_fix_m,
       sqrt((median(x) FILTER (early) - median(x) FILTER (NOT early)) ** 2
            + (median(y) FILTER (early) - median(y) FILTER (NOT early)) ** 2) AS shift_m,
       shift_m > 150 AS moved
FROM dark GROUP BY ind, night
