WITH numbered AS (
    SELECT *, row_number() OVER w - 2 AS step_no, lag(ts) OVER w AS from_ts FROM $steps
    WINDOW w AS (PARTITION BY ind ORDER BY ts)
)
SELECT ind, (step_no // 10000)::INT AS piece_no, count(*) + 1 AS n_points, min(from_ts) AS start_ts, max(ts) AS end_ts,
       sum(step_km) * 1000 AS length_m, [arg_min({x: from_x, y: from_y}, ts)] || list({x: x, y: y} ORDER BY ts) AS path
FROM numbered WHERE step_no >= 0 GROUP BY ALL
