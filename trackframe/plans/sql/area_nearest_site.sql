WITH rings AS $usable_rings, positions AS (
    SELECT site_id, lat, lon FROM capture_sites WHERE abs(lat) < 90 AND abs(lon) <= 180
), probes AS (
    SELECT site_id, x, y, unnest((SELECT list(g) FROM rings)) AS g FROM $projected
)
SELECT area_id, first(site_id ORDER BY dist_m, site_id) AS site_id, min(dist_m) AS dist_m
FROM areas LEFT JOIN $ring_distances ON area_id = g GROUP BY area_id
