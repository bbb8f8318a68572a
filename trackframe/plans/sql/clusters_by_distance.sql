-- Reads distances(eps), and clusters each juvenile's nights at each of them.
WITH members AS MATERIALIZED (
    SELECT {ind: ind, eps: eps} AS g, row_number() OVER (ORDER BY shifted_ts) AS id, eps, ind, shifted_ts, x, y,
           year(min(shifted_ts) OVER (PARTITION BY ind))::INT AS area_year
    FROM (SELECT *, unnest((SELECT list(eps) FROM distances)) AS eps FROM $juvenile_nights)
)
SELECT * REPLACE (c::INT AS c) FROM $density_clusters
