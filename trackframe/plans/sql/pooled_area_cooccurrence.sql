WITH pooled AS MATERIALIZED $pooled_cluster_areas, candidates AS MATERIALIZED (
    SELECT c AS g, area_year, hull FROM pooled, (SELECT DISTINCT year(ts) AS area_year FROM $territorial_season)
), regulars AS (
    SELECT g AS c, ind FROM $season_in_hulls GROUP BY ALL HAVING count(DISTINCT ts::DATE) >= 3
)
SELECT c, npoints, ndays, count(ind) AS cooccur, hull FROM pooled LEFT JOIN regulars USING (c) GROUP BY ALL
