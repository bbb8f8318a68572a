WITH clean AS MATERIALIZED $clean_tracks, slots AS (
    SELECT ind,
           unnest(generate_series(time_bucket(INTERVAL 10 MINUTE, min(ts)), max(ts), INTERVAL 10 MINUTE)) AS hour_ts
    FROM clean GROUP BY ind
), around AS (
    SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_ts FROM clean
), nearest AS (
    SELECT limit_minutes, ind, hour_ts, ts AS fix_ts, around.* EXCLUDE (ind, ts, hour_ts)
    FROM (SELECT *, unnest([10, 20, 30]) AS limit_minutes FROM slots WHERE minute(hour_ts) = 0)
    JOIN around USING (ind, hour_ts)
    WHERE abs(epoch_us(ts) - epoch_us(hour_ts)) <= limit_minutes * 60e6
    QUALIFY row_number() OVER (
        PARTITION BY limit_minutes, ind, hour_ts ORDER BY abs(epoch_us(ts) - epoch_us(hour_ts)), ts DESC) = 1
)
FROM nearest
QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY limit_minutes, ind, lat, lon, battery, cohort, age, sunpos)
