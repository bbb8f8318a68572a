SELECT area_id, area_year, count(*) FILTER (in_year >= 3) AS cooccur_year, count(*) FILTER (ever >= 3) AS cooccur_all
FROM areas LEFT JOIN (
    SELECT area_id, ind, count(DISTINCT ts::DATE) FILTER (same_year) AS in_year, count(DISTINCT ts::DATE) AS ever
    FROM $points_in_areas GROUP BY ALL
) USING (area_id) GROUP BY ALL
