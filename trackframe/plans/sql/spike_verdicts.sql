WITH featurized AS MATERIALIZED $featurize_tracks, too_fast AS MATERIALIZED (
    SELECT ind, ts, 'speed' AS removed_by FROM (
        SELECT ind, ts, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) / 1000
                        / ((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 3600e6) AS kmh
        FROM featurized WHERE x IS NOT NULL WINDOW w AS (PARTITION BY ind ORDER BY ts)
    ) QUALIFY kmh >= 65 AND lead(kmh) OVER (PARTITION BY ind ORDER BY ts) >= 65
), too_far AS (
    SELECT ind, ts, 'distance' AS removed_by FROM (
        SELECT ind, ts, sqrt((x - lag(x) OVER v) ** 2 + (y - lag(y) OVER v) ** 2) / 1000 AS km
        FROM featurized ANTI JOIN too_fast USING (ind, ts) WHERE x IS NOT NULL
        WINDOW v AS (PARTITION BY ind ORDER BY ts)
    ) QUALIFY km >= 60 AND lead(km) OVER (PARTITION BY ind ORDER BY ts) >= 60
)
FROM featurized LEFT JOIN (FROM too_fast UNION ALL FROM too_far) USING (ind, ts)
