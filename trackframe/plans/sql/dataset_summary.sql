SELECT count(*) AS n_fixes, count(DISTINCT ind) AS n_individuals,
       count(DISTINCT (ind, ts::DATE)) AS n_individual_days, max(ts)::DATE AS cutoff_date
FROM $clean_tracks
