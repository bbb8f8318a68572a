SELECT floor(x / 100)::BIGINT AS cell_x, floor(y / 100)::BIGINT AS cell_y, sunpos, count(*) AS n_hours,
       count(DISTINCT ind) AS n_individuals, count(DISTINCT hour_ts::DATE) AS n_dates
FROM $resample_hourly WHERE x IS NOT NULL GROUP BY ALL
