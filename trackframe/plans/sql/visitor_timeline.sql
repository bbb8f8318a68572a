SELECT owner_ind, area_rank, ind, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_fixes,
       count(*) FILTER (sunpos = 'day') AS n_day, count(*) FILTER (sunpos = 'twilight') AS n_twilight,
       count(*) FILTER (sunpos = 'night') AS n_night
FROM $fixes_in_candidates GROUP BY ALL
