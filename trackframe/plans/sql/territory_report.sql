WITH rings AS MATERIALIZED (
    SELECT ind AS g, area_year, hull AS ring FROM $natal_territories
), probes AS (
    WITH positions AS (SELECT g, 48.8440e0 AS lat, 2.3611e0 AS lon FROM rings) SELECT g, x, y FROM $projected
), plane AS $ring_centres
SELECT g AS ind, area_year, lon, lat, dist_m FROM rings JOIN $unprojected USING (g) JOIN $ring_distances USING (g)
