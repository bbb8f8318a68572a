WITH distances AS (SELECT unnest([15, 30, 60]) AS eps), best AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY ind, eps) AS found FROM $ranks_by_distance QUALIFY area_rank = 1
), rings AS (
    SELECT g, hull AS ring FROM best
)
SELECT ind, eps AS cluster_dist_m, coalesce(found, 0) AS n_candidates, ndays, cooccur, best.area_m2, x, y
FROM (SELECT ind, unnest([15, 30, 60]) AS eps FROM (SELECT DISTINCT ind FROM $juvenile_nights))
LEFT JOIN best USING (ind, eps) LEFT JOIN $ring_centres USING (g)
