WITH lines AS (FROM register_lines), bound AS (
    SELECT *, [list_position(header, title) FOR title IN ['ind', 'birthyear', 'cohort', 'ringed', 'tag_lost']]
           AS places,
           [fields[place] FOR place IN places] AS f
    FROM $csv_records
), judged AS (
    SELECT file_id, line_no, CASE
        WHEN list_count(places) < 5 THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN f[1] IS NULL OR NOT regexp_full_match(f[2], '\d{4}')
          OR f[4] IS DISTINCT FROM strftime(try_cast(f[4] AS DATE), '%Y-%m-%d')
          OR f[5] IS DISTINCT FROM strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        THEN 'bad_value' END AS fault, if(fault IS NULL, f, NULL) AS v
    FROM bound
)
SELECT file_id, line_no,
       coalesce(fault, if(row_number() OVER newest_first = 1, 'ok', 'superseded')) AS status,
       v[1] AS ind, v[2]::INT AS birthyear, v[3] AS cohort, v[4]::DATE AS ringed, v[5]::TIMESTAMP AS tag_lost
FROM judged WINDOW newest_first AS (PARTITION BY v[1] ORDER BY file_id DESC, line_no DESC)
