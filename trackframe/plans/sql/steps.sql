SELECT *, lag(x) OVER w AS from_x, lag(y) OVER w AS from_y,
       sqrt((x - from_x) ** 2 + (y - from_y) ** 2) / 1000 AS step_km,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 3600e6 AS step_h, step_km / step_h AS speed_kmh
FROM $clean_tracks WHERE x IS NOT NULL WINDOW w AS (PARTITION BY ind ORDER BY ts)
