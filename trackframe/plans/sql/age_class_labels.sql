SELECT DISTINCT ind, date_trunc('month', ts)::DATE AS month_start, age = 0 AS juvenile
FROM $clean_tracks WHERE x IS NOT NULL
