WITH cut AS (
    SELECT *, count(*) FILTER (speed_kmh >= 65 OR step_km >= 60) OVER (PARTITION BY ind ORDER BY ts) AS piece
    FROM $steps
), pieces AS MATERIALIZED (
    SELECT ind, piece, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes, arg_min(cut, ts) AS head
    FROM cut GROUP BY ALL
)
SELECT a.ind, a.first_ts, a.last_ts, a.n_fixes, a.head.step_km AS in_km, b.head.step_km AS out_km,
       sqrt((b.head.x - a.head.from_x) ** 2 + (b.head.y - a.head.from_y) ** 2) / 1000 AS bridge_km
FROM pieces a JOIN pieces b ON a.ind = b.ind AND b.piece = a.piece + 1
WHERE a.piece > 0 AND a.n_fixes <= 3
