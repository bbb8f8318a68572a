WITH RECURSIVE hourly AS MATERIALIZED (FROM $resample_hourly WHERE x IS NOT NULL), links AS MATERIALIZED (
    SELECT unnest([ind_a, ind_b]) AS ind, unnest([ind_b, ind_a]) AS other
    FROM (SELECT ind_a, ind_b FROM $dyads_of GROUP BY ALL HAVING count(DISTINCT hour_ts::DATE) >= 3)
), reached(seed, ind) AS (
    SELECT DISTINCT ind, ind FROM hourly
    UNION
    SELECT seed, other FROM reached JOIN links USING (ind)
)
SELECT ind, min(seed) AS group_ind, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ind = reached.ind) AS n_links
FROM reached GROUP BY ind
