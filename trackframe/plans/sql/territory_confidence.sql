WITH sweep AS MATERIALIZED $regular_use_sweep, contests AS (
    SELECT ind, c, count(*) OVER (PARTITION BY ind) AS n_candidates, lead(cooccur) OVER ranks - cooccur AS user_margin,
           ndays - lead(ndays) OVER ranks AS night_margin
    FROM sweep WHERE min_days = 3 WINDOW ranks AS (PARTITION BY ind ORDER BY area_rank) QUALIFY area_rank = 1
)
SELECT *, CASE WHEN user_margin IS NULL THEN 'only' WHEN user_margin != 0 THEN 'users'
               WHEN night_margin != 0 THEN 'nights' ELSE 'tie' END AS decided_by,
       (SELECT avg((area_rank = 1)::INT) FROM sweep s WHERE s.ind = w.ind AND s.c = w.c) AS agreement
FROM contests w
