WITH members AS MATERIALIZED (
    SELECT 0 AS g, row_number() OVER (ORDER BY ind, shifted_ts) AS id, 30 AS eps, ind, shifted_ts, x, y
    FROM $juvenile_nights
)
FROM $density_clusters
