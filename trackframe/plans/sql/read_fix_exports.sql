WITH lines AS (FROM export_lines), bound AS (
    SELECT *, [list_position(header, title) FOR title IN [
               'individual-local-identifier', 'timestamp', 'location-lat', 'location-long',
               'battery-charge-percent', 'orn:transmission-protocol']] AS places,
           [fields[place] FOR place IN places] AS f
    FROM $csv_records
), judged AS (
    SELECT file_id, line_no, CASE
        WHEN list_count(places) < 6 THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          OR f[2] IS NOT NULL AND try_cast(f[2] AS TIMESTAMP) IS NULL
          OR list_bool_or([NOT regexp_full_match(n, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR n IN f[3:5]])
        THEN 'bad_value' ELSE 'ok' END AS status, if(status = 'ok', f, NULL) AS v
    FROM bound
)
SELECT file_id, line_no, status, v[1] AS raw_id, v[2]::TIMESTAMP AS ts, nullif(v[3], 'NaN')::DOUBLE AS lat,
       nullif(v[4], 'NaN')::DOUBLE AS lon, nullif(v[5], 'NaN')::DOUBLE AS battery, v[6] AS protocol
FROM judged
