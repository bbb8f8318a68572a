WITH roosts AS MATERIALIZED $night_roosts, mates AS (
    SELECT a.ind, night, b.ind AS mate, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS dist_m
    FROM roosts a JOIN roosts b USING (night) WHERE a.ind != b.ind AND dist_m <= 25
)
SELECT ind, night, count(mate) AS n_mates, first(mate ORDER BY dist_m, mate) AS nearest_ind, min(dist_m) AS nearest_m
FROM roosts LEFT JOIN mates USING (ind, night) GROUP BY ALL
