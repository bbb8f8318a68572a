-- Reads candidates(g, area_year, hull), and finds the season's fixes that no edge has on its right.
SELECT g, s.ind, ts, sunpos
FROM (
    SELECT *, list_min([v.x FOR v IN hull]) AS west, list_max([v.x FOR v IN hull]) AS east,
              list_min([v.y FOR v IN hull]) AS south, list_max([v.y FOR v IN hull]) AS north
    FROM candidates
) JOIN $territorial_season s ON year(ts) = area_year AND x BETWEEN west AND east AND y BETWEEN south AND north
WHERE list_bool_and([
    (side[2].x - side[1].x) * (y - side[1].y) >= (side[2].y - side[1].y) * (x - side[1].x)
    FOR side IN list_zip(hull, hull[2:] || hull[:1])
])
