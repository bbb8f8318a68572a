WITH tracked AS (
    SELECT r.ind AS owner_ind, area_rank, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_tracked
    FROM $ranked_candidates r JOIN $territorial_season s ON s.ind = r.ind AND year(ts) = area_year
    WHERE x IS NOT NULL GROUP BY ALL
), inside AS (
    SELECT owner_ind, area_rank, month_start, sum(n_fixes) FILTER (ind = owner_ind) AS n_own,
           sum(n_fixes) FILTER (ind != owner_ind) AS n_other,
           list(ind ORDER BY n_fixes DESC, ind) FILTER (ind != owner_ind) AS visitors
    FROM $visitor_timeline GROUP BY ALL
)
SELECT owner_ind, area_rank, month_start, coalesce(n_tracked, 0) AS n_owner_tracked,
       coalesce(n_own, 0)::BIGINT AS n_owner_fixes, coalesce(n_other, 0)::BIGINT AS n_visitor_fixes,
       coalesce(len(visitors), 0) AS n_visitors, visitors[1] AS main_visitor,
       CASE WHEN n_tracked IS NULL THEN 'unknown' WHEN n_own > 0 AND n_other > 0 THEN 'shared'
            WHEN n_own > 0 THEN 'exclusive' WHEN n_other > 0 THEN 'taken' ELSE 'vacant' END AS tenure
FROM tracked FULL JOIN inside USING (owner_ind, area_rank, month_start)
