WITH positions AS (
    SELECT DISTINCT event_id, ind, tag_id, lat, lon,
           if(isfinite(hdop) AND hdop >= 0, least(floor(hdop), 10), -1)::INT AS hdop_class
    FROM fixes JOIN individuals ON ind = left(raw_id, 4)
    WHERE epoch_us(ts) > epoch_us(tag_lost) AND protocol IS DISTINCT FROM 'SMS' AND ind != '[FRP'
      AND abs(lat) < 90 AND abs(lon) <= 180
), errors AS (
    SELECT ind, tag_id, hdop_class, sqrt((x - median(x) OVER tag) ** 2 + (y - median(y) OVER tag) ** 2) AS error_m
    FROM $projected WINDOW tag AS (PARTITION BY ind, tag_id) QUALIFY count(*) OVER tag >= 10
)
SELECT hdop_class, count(*) AS n_events, count(DISTINCT (ind, tag_id)) AS n_tags, median(error_m) AS median_error_m,
       list(error_m ORDER BY error_m)[(95 * count(*) + 99) // 100] AS p95_error_m,
       avg((error_m <= 25)::INT) AS share_within
FROM errors GROUP BY hdop_class
