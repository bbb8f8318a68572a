SELECT ind, ts::DATE AS utc_date, count(*) FILTER (sunpos = 'day') AS n_day,
       count(*) FILTER (sunpos = 'twilight') AS n_twilight, count(*) FILTER (sunpos = 'night') AS n_night
FROM $clean_tracks WHERE age = 0 GROUP BY ALL
