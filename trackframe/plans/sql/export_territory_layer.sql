WITH closed AS (
    SELECT *, if(len(hull) > 2, hull || hull[:1], hull) AS ring FROM $natal_territories
), plane AS (
    SELECT ind, (generate_subscripts(ring, 1) - 1)::INT AS vertex_no, area_year,
           ['Point', 'LineString', 'Polygon'][least(len(hull), 3)] AS geometry_type, unnest(ring, recursive := true)
    FROM closed
)
SELECT * EXCLUDE (x, y) FROM $unprojected
