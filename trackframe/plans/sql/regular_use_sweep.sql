WITH candidates AS MATERIALIZED (
    SELECT {owner_ind: ind, c: c} AS g, area_year, ndays, hull FROM $candidate_areas
), users AS (
    SELECT g, count(DISTINCT ts::DATE) AS n_dates FROM $season_in_hulls GROUP BY g, ind
), counted AS (
    SELECT g.owner_ind AS ind, min_days, g.c AS c, ndays, greatest(count(*) FILTER (n_dates >= min_days), 1) AS cooccur
    FROM (SELECT *, unnest([1, 2, 3, 5, 7]) AS min_days FROM candidates) LEFT JOIN users USING (g) GROUP BY ALL
)
SELECT ind, min_days, row_number() OVER (PARTITION BY ind, min_days ORDER BY cooccur, ndays DESC, c)::INT AS area_rank,
       c, ndays, cooccur
FROM counted
