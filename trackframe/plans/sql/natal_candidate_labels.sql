WITH rings AS MATERIALIZED (
    SELECT {ind: ind, c: c} AS g, ind, area_rank, hull AS ring FROM $ranked_candidates
), probes AS (
    WITH positions AS (FROM known_nests WHERE abs(lat) < 90 AND abs(lon) <= 180)
    SELECT g, x, y, nest_id FROM $projected JOIN rings USING (ind)
)
SELECT ind, area_rank, bool_or(dist_m <= 30) AS natal FROM rings LEFT JOIN $ring_distances USING (g) GROUP BY ALL
