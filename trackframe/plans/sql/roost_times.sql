WITH tracks AS MATERIALIZED $clean_tracks, roosts AS MATERIALIZED (
    SELECT *, night + INTERVAL 1 DAY - to_seconds(floor(lon * 240)) AS midnight FROM $roosts_of
), moments AS (
    SELECT ind, night, lat, lon, midnight + to_hours(unnest([-12, 12])) AS ts FROM roosts
), sun AS (
    SELECT ind, night, arg_min_null(sunset_start_s, ts) AS sunset, arg_max_null(sunrise_end_s, ts) AS sunrise
    FROM $with_sun_times GROUP BY ALL
), placed AS (
    SELECT r.ind, night, ts, midnight, sqrt((t.x - r.x) ** 2 + (t.y - r.y) ** 2) > 150 AS away,
           lag(ts) OVER w AS earlier, lead(ts) OVER w AS later
    FROM roosts r JOIN tracks t ON r.ind = t.ind AND night = (ts - INTERVAL 12 HOUR)::DATE AND t.x IS NOT NULL
    WINDOW w AS (PARTITION BY r.ind, night ORDER BY ts)
), stays AS (
    SELECT ind, night, epoch_us(arg_min_null(earlier, ts)) AS a, epoch_us(min(ts)) AS b,
           epoch_us(max(ts)) AS c, epoch_us(arg_max_null(later, ts)) AS d
    FROM (
        FROM placed QUALIFY NOT away AND count(*) FILTER (away) OVER (PARTITION BY ind, night ORDER BY ts)
                                       = count(*) FILTER (away AND ts < midnight) OVER (PARTITION BY ind, night)
    )
    GROUP BY ALL
)
SELECT ind, night,
       make_timestamp((a + b) // 2) AS arrival_ts, ((a + b) / 2e6 - sunset) / 60 AS arrival_sun_min,
       (b - a) / 120e6 AS arrival_error_min,
       make_timestamp((c + d) // 2) AS departure_ts, ((c + d) / 2e6 - sunrise) / 60 AS departure_sun_min,
       (d - c) / 120e6 AS departure_error_min
FROM stays JOIN sun USING (ind, night)
