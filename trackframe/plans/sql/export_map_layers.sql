WITH placed AS MATERIALIZED (
    SELECT ind, ts, sunpos, {lon: lon, lat: lat} AS spot FROM $clean_tracks WHERE x IS NOT NULL
), corners AS (
    WITH closed AS (
        SELECT *, if(len(hull) > 2, hull || hull[:1], hull) AS ring FROM $ranked_candidates
    ), plane AS (
        SELECT ind, area_rank, generate_subscripts(ring, 1) AS vertex_no,
               ['Point', 'LineString', 'Polygon'][least(len(hull), 3)] AS shape, unnest(ring, recursive := true)
        FROM closed
    )
    FROM $unprojected
)
SELECT 'fixes' AS layer_name, ind, row_number() OVER (PARTITION BY ind ORDER BY ts) - 1 AS feature_no, sunpos AS label,
       'Point' AS geometry_type, [spot] AS coords
FROM placed
UNION ALL
SELECT 'tracks', ind, piece_no, NULL, 'LineString', list(spot ORDER BY ts)
FROM $trajectories JOIN placed USING (ind) WHERE ts BETWEEN start_ts AND end_ts GROUP BY ind, piece_no
UNION ALL
SELECT 'roosts', ind, row_number() OVER (PARTITION BY ind ORDER BY night) - 1, night::VARCHAR, 'Point',
       [{lon: lon, lat: lat}]
FROM $night_roosts
UNION ALL
SELECT 'candidates', ind, area_rank - 1, area_rank::VARCHAR, shape, list({lon: lon, lat: lat} ORDER BY vertex_no)
FROM corners GROUP BY ind, area_rank, shape
