WITH dated AS MATERIALIZED (
    SELECT *, {ind: ind, utc_date: ts::DATE} AS g FROM $clean_tracks
), points AS (
    FROM dated WHERE x IS NOT NULL
), summary AS (
    SELECT g, min(cohort) AS cohort, max(age) AS age, median(battery) AS battery, count(x) AS npoints
    FROM dated GROUP BY g
)
SELECT g.ind, g.utc_date, cohort, age, battery, npoints, if(npoints >= 2, diagonal, NULL) AS range_m
FROM summary LEFT JOIN $smallest_rectangles USING (g)
