WITH tracks AS MATERIALIZED $clean_tracks, trips AS (
    SELECT r.ind, night, ts, sqrt((r.x - t.x) ** 2 + (r.y - t.y) ** 2) AS dist_m
    FROM $roosts_of r JOIN tracks t ON r.ind = t.ind AND ts::DATE = night + 1 WHERE t.sunpos = 'day'
)
SELECT ind, night, count(*) AS n_day_fixes, median(dist_m) AS median_dist_m, max(dist_m) AS max_dist_m,
       first(ts ORDER BY dist_m DESC, ts) AS farthest_ts
FROM trips GROUP BY ALL
