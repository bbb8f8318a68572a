WITH members AS MATERIALIZED (
    SELECT 0 AS g, row_number() OVER (ORDER BY ind, night) AS id, 30 AS eps, ind, night, x, y FROM $night_roosts
)
SELECT ind, night, x, y, c AS site_no FROM $density_clusters WHERE c >= 0
