-- Reads tracks, featurized or clean.
WITH positions AS (
    SELECT cohort, ind, (ts - INTERVAL 12 HOUR)::DATE AS night, median(lat) AS lat, median(lon) AS lon, sunpos,
           count(*) AS n, sqrt(var_samp(x) + var_samp(y)) AS std_m
    FROM tracks WHERE sunpos = 'night' AND cohort IS NOT NULL GROUP BY ALL
)
FROM $projected
