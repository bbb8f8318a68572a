WITH ranked AS MATERIALIZED $ranked_candidates, young AS MATERIALIZED (
    SELECT ind, ts, sunpos, x, y FROM $clean_tracks WHERE age = 0 AND x IS NOT NULL
), slept AS (
    SELECT ind, area_rank, count(*) AS n_night_fixes, min(days_since_first) AS first_day,
           max(days_since_first) AS last_day
    FROM $label_night_fixes GROUP BY ALL
), stayed AS (
    WITH rings AS MATERIALIZED (
        SELECT {ind: ind, c: c} AS g, ind, area_rank, hull AS ring FROM ranked
    ), probes AS (
        SELECT g, ind, area_rank, ts, sunpos, x, y FROM young JOIN rings USING (ind)
    )
    SELECT ind, area_rank, count(*) FILTER (held AND sunpos = 'day') AS n_day,
           count(*) FILTER (held AND sunpos = 'twilight') AS n_twilight,
           count(*) FILTER (held AND sunpos = 'night') AS n_night,
           n_day / nullif(count(*) FILTER (sunpos = 'day'), 0) AS day_share
    FROM $ring_distances GROUP BY ind, area_rank
), visited AS (
    SELECT owner_ind AS ind, area_rank, count(*) AS n_fixes, count(DISTINCT v.ind) AS n_birds,
           count(DISTINCT ts::DATE) AS n_dates
    FROM $visitor_fixes v GROUP BY owner_ind, area_rank
)
SELECT ind, area_rank, cooccur, n_night_fixes, first_day, last_day, n_day, n_twilight, n_night, day_share,
       coalesce(n_fixes, 0) AS n_visitor_fixes, coalesce(n_birds, 0) AS n_visitors,
       coalesce(n_dates, 0) AS n_visitor_days
FROM ranked JOIN slept USING (ind, area_rank) JOIN stayed USING (ind, area_rank) LEFT JOIN visited USING (ind, area_rank)
