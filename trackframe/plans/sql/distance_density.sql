WITH sample AS (
    SELECT list(dist_m / 1000) AS kms, stddev_samp(dist_m / 1000) * count(*) ** -0.2 AS h,
           greatest(min(dist_m) / 1000 - 3 * h, 0) AS low, max(dist_m) / 1000 + 3 * h AS high
    FROM $territory_report HAVING min(dist_m) < max(dist_m)
), grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS dist_km
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM sample)
)
SELECT point_no, dist_km,
       list_avg([exp(-0.5 * ((dist_km - km) / h) ** 2) FOR km IN kms]) / (h * sqrt(2 * pi())) AS density
FROM grid
