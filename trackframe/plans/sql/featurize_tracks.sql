WITH positions AS (
    SELECT ind, ts, lat, lon, battery, cohort, age, CASE
        WHEN epoch(ts) < dawn_s OR epoch(ts) > dusk_s THEN 'night'
        WHEN epoch(ts) > sunrise_end_s AND epoch(ts) < sunset_start_s THEN 'day'
        ELSE 'twilight' END AS sunpos
    FROM $tracks_with_sun_times
)
FROM $projected
