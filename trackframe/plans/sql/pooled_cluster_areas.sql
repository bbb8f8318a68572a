WITH labelled AS MATERIALIZED (FROM $pooled_clusters WHERE c >= 0), points AS (
    SELECT c AS g, x, y FROM labelled WHERE core
), regular AS (
    SELECT c, count(*) AS npoints, count(DISTINCT shifted_ts::DATE) AS ndays, count(DISTINCT ind) AS n_individuals
    FROM labelled GROUP BY c HAVING ndays >= 3 AND count(*) FILTER (core) >= 9
)
SELECT regular.*, area_m2, hull FROM regular JOIN $convex_hulls ON c = g
