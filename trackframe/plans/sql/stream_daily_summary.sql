SELECT ind, ts::DATE AS utc_date, min(cohort) AS cohort, max(age) AS age, count(*) AS n_fixes, count(lat) AS npoints,
       median(battery) AS battery
FROM $load_tracks GROUP BY ALL
