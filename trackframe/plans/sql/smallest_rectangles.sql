-- Reads points(g, x, y) and tries a rectangle along every hull edge of each group.
WITH rings AS MATERIALIZED (
    SELECT g, hull AS ring FROM $convex_hulls
), turned AS (
    SELECT g, i, atan2(y2 - y1, x2 - x1) AS angle, len(ring) AS corners, unnest(ring) AS v, x1, y1
    FROM $ring_sides JOIN rings USING (g)
), boxes AS (
    SELECT g, max(along) - min(along) AS a, if(corners > 2, max(across) - min(across), 0) AS b
    FROM (
        SELECT *, (v.x - x1) * cos(angle) + (v.y - y1) * sin(angle) AS along,
                  (v.y - y1) * cos(angle) - (v.x - x1) * sin(angle) AS across
        FROM turned
    )
    GROUP BY g, i, corners
)
SELECT g, min(sqrt(a * a + b * b)) AS diagonal
FROM (SELECT * FROM boxes QUALIFY a * b <= min(a * b) OVER (PARTITION BY g) * (1 + 1e-9) + 1e-6)
GROUP BY g
