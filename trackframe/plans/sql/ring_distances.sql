-- Reads rings(g, ring) and probes(g, x, y, ...), and measures each probe against every side of its ring.
WITH measured AS (
    SELECT p AS probe, x2 - x1 AS ex, y2 - y1 AS ey, ex * (y - y1) - ey * (x - x1) AS turn,
           turn = 0 AND (x - x1) * (x - x2) <= 0 AND (y - y1) * (y - y2) <= 0 AS touches,
           (y1 > y) != (y2 > y) AND turn * ey > 0 AS crosses,
           if(ex = 0 AND ey = 0, 0, least(greatest((ex * (x - x1) + ey * (y - y1)) / (ex * ex + ey * ey), 0), 1)) AS t,
           sqrt((x - x1 - t * ex) ** 2 + (y - y1 - t * ey) ** 2) AS gap
    FROM probes p JOIN $ring_sides s ON p.g = s.g
)
SELECT probe.*, held, if(held, 0, gap) AS dist_m
FROM (SELECT probe, bool_or(touches) OR count_if(crosses) % 2 = 1 AS held, min(gap) AS gap FROM measured GROUP BY probe)
