WITH tracks AS MATERIALIZED (
    SELECT *, row_number() OVER w + count(*) FILTER (step_h > 24) OVER w AS tick FROM $steps
    WINDOW w AS (PARTITION BY ind ORDER BY ts)
), inside AS (
    SELECT area_id, ind, ts, tick - row_number() OVER (PARTITION BY area_id, ind ORDER BY ts) AS visit
    FROM $tracks_in_areas JOIN tracks USING (ind, ts)
)
SELECT area_id, ind, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes
FROM inside GROUP BY area_id, ind, visit
