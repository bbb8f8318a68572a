WITH gaps AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ind, x IS NULL ORDER BY ts))) / 3600e6 AS gap_h
    FROM $clean_tracks
), calendar AS (
    SELECT ind, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM gaps GROUP BY ind
)
SELECT ind, month_start, count(ts) AS n_fixes, count(x) AS n_located,
       count(DISTINCT ts::DATE) FILTER (x IS NOT NULL) AS n_days, max(gap_h) FILTER (x IS NOT NULL) AS longest_gap_h,
       median(battery) AS battery
FROM calendar LEFT JOIN gaps USING (ind, month_start) GROUP BY ALL
