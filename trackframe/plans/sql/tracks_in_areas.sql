-- Reads tracks, and casts a ray from every fix through all sides of every area at its height.
WITH rings AS $usable_rings, level AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
    FROM $ring_sides JOIN tracks ON y >= least(y1, y2) AND y <= greatest(y1, y2)
)
SELECT g AS area_id, ind, ts FROM level GROUP BY ALL
HAVING bool_or(turn = 0 AND (x - x1) * (x - x2) <= 0) OR count_if((y1 > y) != (y2 > y) AND turn * (y2 - y1) > 0) % 2 = 1
