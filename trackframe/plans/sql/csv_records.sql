-- Reads lines(file_id, line_no, line_text) and gives each record's fields beside its file's header.
WITH stripped AS (
    SELECT file_id, line_no, rtrim(ltrim(line_text, chr(65279)), chr(13)) AS record FROM lines
), split AS (
    SELECT file_id, line_no, CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM stripped WHERE record != ''
)
SELECT *, first_value(fields) OVER in_file AS header FROM split
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY row_number() OVER in_file > 1
