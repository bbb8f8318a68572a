-- Reads rings(g, ring) and gives each one's area and centre.
SELECT g, if(abs(sum(turn)) / 2 < 1e-6, 0, abs(sum(turn)) / 2) AS area_m2,
       if(area_m2 = 0, (min(x1) + max(x1)) / 2, x0 + sum((x1 + x2 - 2 * x0) * turn) / (3 * sum(turn))) AS x,
       if(area_m2 = 0, (min(y1) + max(y1)) / 2, y0 + sum((y1 + y2 - 2 * y0) * turn) / (3 * sum(turn))) AS y
FROM (SELECT *, (x1 - x0) * (y2 - y0) - (y1 - y0) * (x2 - x0) AS turn FROM $ring_sides)
GROUP BY g, x0, y0
