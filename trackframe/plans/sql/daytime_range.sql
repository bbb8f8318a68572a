WITH points AS MATERIALIZED (
    SELECT {ind: ind, utc_date: ts::DATE} AS g, x, y FROM $clean_tracks WHERE sunpos = 'day'
), daylight AS (
    SELECT g.ind, g.utc_date, n, diagonal
    FROM (SELECT g, count(*) AS n FROM points GROUP BY g) JOIN $smallest_rectangles USING (g)
)
SELECT ind, utc_date, coalesce(n, 0) AS n_day_fixes, if(n >= 2, diagonal, NULL) AS day_range_m, range_m
FROM $daily_range LEFT JOIN daylight USING (ind, utc_date)
