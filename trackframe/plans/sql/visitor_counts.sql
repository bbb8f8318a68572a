SELECT owner_ind, ind, count(*) AS n_matches, count(DISTINCT area_rank) AS n_areas
FROM $fixes_in_candidates GROUP BY ALL
