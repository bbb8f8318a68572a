SELECT ind, limit_minutes, count(hour_ts) AS n_hours,
       n_hours / nullif(max(if(limit_minutes = 30, n_hours, 0)) OVER (PARTITION BY ind), 0) AS kept_share,
       avg(abs(epoch_us(hour_ts) - epoch_us(fix_ts))) / 1e6 AS mean_offset_s
FROM (SELECT ind, unnest([10, 20, 30]) AS limit_minutes FROM (SELECT DISTINCT ind FROM $clean_tracks))
LEFT JOIN $hours_by_limit USING (ind, limit_minutes)
GROUP BY ind, limit_minutes
