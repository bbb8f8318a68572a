WITH final AS (
    SELECT * EXCLUDE (edit_id) FROM (FROM register_edits UNION ALL BY NAME FROM individuals)
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY edit_id DESC NULLS LAST) = 1
)
SELECT f.ind, f.birthyear, f.cohort, f.ringed, make_timestamp(epoch_us(f.tag_lost)) AS tag_lost, CASE
    WHEN o.ind IS NULL THEN 'inserted'
    WHEN (f.birthyear, f.cohort, f.ringed, f.tag_lost) IS DISTINCT FROM (o.birthyear, o.cohort, o.ringed, o.tag_lost)
    THEN 'updated' ELSE 'unchanged' END AS outcome
FROM final f LEFT JOIN individuals o ON f.ind = o.ind
