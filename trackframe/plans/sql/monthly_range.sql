SELECT if(age = 0, 'juvenile', 'adult') AS age_class, ind, month(utc_date)::INT AS month_no,
       count(range_m) AS n_days, avg(range_m) / 1000 AS mean_range_km
FROM $daily_range WHERE cohort IN ('2020', '2021', '2022', '2024') GROUP BY ALL
