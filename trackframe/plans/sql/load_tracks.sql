WITH admitted AS (
    SELECT left(raw_id, 4) AS ind, make_timestamp(epoch_us(ts)) AS ts,
           if(abs(f.lat) < 90 AND abs(f.lon) <= 180, f.lat, NULL) AS lat,
           if(abs(f.lat) < 90 AND abs(f.lon) <= 180, f.lon, NULL) AS lon,
           if(isfinite(battery), battery, NULL) AS battery
    FROM fixes f
    WHERE f.ts IS NOT NULL AND protocol IS DISTINCT FROM 'SMS' AND left(raw_id, 4) != '[FRP'
)
SELECT admitted.*, cohort, (year(ts) - birthyear - (month(ts) < 5)::INT)::INT AS age
FROM admitted LEFT JOIN individuals USING (ind)
WHERE tag_lost IS NULL OR epoch_us(ts) <= epoch_us(tag_lost)
QUALIFY row_number() OVER (PARTITION BY ind, ts ORDER BY lat NULLS LAST, lon NULLS LAST, battery NULLS LAST) = 1
