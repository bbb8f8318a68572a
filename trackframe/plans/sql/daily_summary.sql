SELECT ind, ts::DATE AS utc_date, min(cohort) AS cohort, max(age) AS age, count(*) AS n_fixes, count(x) AS npoints,
       median(battery) AS battery
FROM $clean_tracks GROUP BY ALL
