SELECT ind, n_night_fixes, count(c) AS n_candidates, count(*) FILTER (cooccur = 1) AS n_exclusive
FROM (SELECT ind, count(*) AS n_night_fixes FROM $juvenile_nights GROUP BY ind)
LEFT JOIN $ranked_candidates USING (ind) GROUP BY ALL
