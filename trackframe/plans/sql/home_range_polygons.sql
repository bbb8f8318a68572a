WITH centred AS (
    SELECT ind, (year(ts) - (month(ts) < 5)::INT)::INT AS life_year, x, y,
           sqrt((x - median(x) OVER w) ** 2 + (y - median(y) OVER w) ** 2) AS dist_m, count(*) OVER w AS n_fixes
    FROM $clean_tracks WHERE x IS NOT NULL WINDOW w AS (PARTITION BY ind, life_year)
), judged AS MATERIALIZED (
    SELECT *, {ind: ind, life_year: life_year} AS g,
           rank() OVER (PARTITION BY ind, life_year ORDER BY dist_m) <= (95 * n_fixes + 99) // 100 AS kept
    FROM centred
), central AS (
    WITH points AS (FROM judged WHERE kept) FROM $convex_hulls
), whole AS (
    WITH points AS (FROM judged) SELECT g, area_m2 AS full_area_m2 FROM $convex_hulls
)
SELECT g.ind, g.life_year, n_fixes, n_kept, area_m2, full_area_m2, hull
FROM (SELECT g, n_fixes, count(*) AS n_kept FROM judged WHERE kept GROUP BY ALL) JOIN central USING (g)
JOIN whole USING (g)
