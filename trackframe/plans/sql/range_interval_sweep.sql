WITH points AS MATERIALIZED (
    SELECT {ind: ind, utc_date: ts::DATE, interval_h: interval_h} AS g, x, y
    FROM (SELECT *, unnest([1, 2, 4, 6]) AS interval_h FROM $clean_tracks WHERE x IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY g, hour(ts) // interval_h ORDER BY ts) = 1
), thinned AS (
    SELECT g.ind, g.utc_date, g.interval_h, n, diagonal
    FROM (SELECT g, count(*) AS n FROM points GROUP BY g) JOIN $smallest_rectangles USING (g)
)
SELECT ind, interval_h, count(*) AS n_days, avg(n) AS mean_fixes, avg(diagonal / range_m) AS range_share
FROM thinned JOIN $daily_range USING (ind, utc_date) WHERE npoints >= 12 AND range_m > 0 GROUP BY ALL
