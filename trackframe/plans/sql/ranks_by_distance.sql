-- Reads distances(eps).
WITH candidates AS MATERIALIZED $areas_by_distance, users AS (
    SELECT g, count(*) AS regulars
    FROM (SELECT g, ind FROM $season_in_hulls GROUP BY ALL HAVING count(DISTINCT ts::DATE) >= 3) GROUP BY g
)
SELECT candidates.*, coalesce(regulars, 1) AS cooccur,
       row_number() OVER (PARTITION BY ind, eps ORDER BY cooccur, ndays DESC, c)::INT AS area_rank
FROM candidates LEFT JOIN users USING (g)
