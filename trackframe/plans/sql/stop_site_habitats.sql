WITH stays AS MATERIALIZED (
    SELECT *, first_ts AS ts, epoch_us(last_ts) - epoch_us(first_ts) AS micros,
           sum(micros) OVER (PARTITION BY site_no) AS total
    FROM $daytime_stops WHERE site_no >= 0
), tracks AS (
    SELECT ind, ts, x, y FROM stays
), habitats AS (
    SELECT DISTINCT ind, ts, coalesce(nullif(
        translate(trim(habitat, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
               'unknown') AS kind
    FROM $tracks_in_areas JOIN areas USING (area_id)
)
SELECT site_no, coalesce(kind, 'unmapped') AS habitat, count(*) AS n_stops, sum(micros) / 3600e6 AS hours,
       sum(micros) / max(total) AS time_share
FROM stays LEFT JOIN habitats USING (ind, ts) GROUP BY ALL
