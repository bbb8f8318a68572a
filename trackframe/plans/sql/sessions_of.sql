-- Reads tracks, loaded or clean.
WITH gaps AS (
    SELECT ind, ts, ts >= lag(ts) OVER (PARTITION BY ind ORDER BY ts) + INTERVAL 24 HOUR AS breaks FROM tracks
)
SELECT ind, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ind ORDER BY ts) AS spell FROM gaps)
GROUP BY ind, spell
