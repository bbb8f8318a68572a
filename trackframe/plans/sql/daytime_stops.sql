WITH RECURSIVE daylight AS MATERIALIZED (
    SELECT ind, ts::DATE AS utc_date, ts, x, y, row_number() OVER (PARTITION BY ind, utc_date ORDER BY ts) AS n
    FROM $clean_tracks WHERE sunpos = 'day'
), walked AS (
    SELECT *, {ts: ts, x: x, y: y} AS anchor FROM daylight WHERE n = 1
    UNION ALL
    SELECT d.*, if(sqrt((d.x - anchor.x) ** 2 + (d.y - anchor.y) ** 2) <= 30, anchor, {ts: d.ts, x: d.x, y: d.y})
    FROM walked w JOIN daylight d ON d.ind = w.ind AND d.utc_date = w.utc_date AND d.n = w.n + 1
), members AS MATERIALIZED (
    SELECT 0 AS g, row_number() OVER (ORDER BY ind, first_ts) AS id, 30 AS eps, *
    FROM (
        SELECT ind, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes, avg(x) AS x, avg(y) AS y
        FROM walked GROUP BY ind, anchor HAVING epoch_us(last_ts) - epoch_us(first_ts) >= 900000000
    )
)
SELECT ind, first_ts, last_ts, n_fixes, x, y, c AS site_no FROM $density_clusters
