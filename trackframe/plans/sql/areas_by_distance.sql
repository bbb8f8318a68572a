-- Reads distances(eps).
WITH labelled AS MATERIALIZED (
    SELECT * REPLACE ({ind: ind, eps: eps, c: c} AS g) FROM $clusters_by_distance WHERE c >= 0
), points AS (
    FROM labelled WHERE core
), regular AS (
    SELECT g, eps, ind, c, area_year, count(*) AS npoints, count(DISTINCT shifted_ts::DATE) AS ndays
    FROM labelled GROUP BY ALL HAVING ndays >= 3 AND count(*) FILTER (core) >= 9
)
SELECT regular.*, area_m2, hull FROM regular JOIN $convex_hulls USING (g)
