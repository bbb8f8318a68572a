-- Reads hourly, the resampled tracks.
SELECT a.ind AS ind_a, b.ind AS ind_b, hour_ts, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS dist_m,
       abs(epoch_us(a.fix_ts) - epoch_us(b.fix_ts)) / 1e6 AS lag_s
FROM hourly a JOIN hourly b USING (hour_ts) WHERE a.ind < b.ind AND dist_m <= 25
