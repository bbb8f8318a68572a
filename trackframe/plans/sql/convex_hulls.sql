-- Reads points(g, x, y) and wraps each group g like a gift: always the least turn, then the farthest point.
WITH RECURSIVE places AS MATERIALIZED (
    SELECT DISTINCT g, x, y FROM points
), walk(g, step, origin, here, heading) AS (
    SELECT g, 0, min({x: x, y: y}), min({x: x, y: y}), -pi() / 2 FROM places GROUP BY g
    UNION ALL
    SELECT g, step + 1, origin, best.place, best.angle
    FROM (
        SELECT g, step, origin, min({angle: angle, nearness: -(dx * dx + dy * dy), place: {x: x, y: y}}) AS best
        FROM (
            SELECT *, x - here.x AS dx, y - here.y AS dy,
                   atan2(dy, dx) + if(atan2(dy, dx) <= -pi() / 2, 2 * pi(), 0) AS angle
            FROM walk JOIN places USING (g)
        )
        WHERE angle > heading AND (dx != 0 OR dy != 0)
        GROUP BY ALL
    )
    WHERE best.place != origin
), sides AS (
    SELECT *, coalesce(lead(here) OVER (PARTITION BY g ORDER BY step), origin) AS there FROM walk
)
SELECT g, list(here ORDER BY step) AS hull,
       sum((here.x - origin.x) * (there.y - origin.y) - (here.y - origin.y) * (there.x - origin.x)) / 2 AS area_m2
FROM sides GROUP BY g
