-- Reads urban, the roosts of all but the excluded cohorts, and population, those that count as company.
WITH subjects AS (
    SELECT *, try_cast(cohort AS INT) AS winter FROM urban
    WHERE cohort IN ('2020', '2021', '2022', '2024') AND night <= make_date(try_cast(cohort AS INT) + 1, 3, 31)
), smallest_buffers AS (
    SELECT s.ind, s.night, min(list_max([
        (s.x - p.x) * cos((2 * side + 1) * pi() / 64) + (s.y - p.y) * sin((2 * side + 1) * pi() / 64)
        FOR side IN range(64)
    ])) / cos(pi() / 64) AS needed_m
    FROM subjects s JOIN population p ON p.x BETWEEN s.x - 100 AND s.x + 100 AND p.y BETWEEN s.y - 100 AND s.y + 100
    WHERE s.ind != p.ind AND p.night BETWEEN make_date(winter, 9, 1) AND make_date(winter + 1, 3, 31)
    GROUP BY ALL
)
SELECT * EXCLUDE (winter, needed_m), coalesce(needed_m <= radius_m, false)::INT AS communal
FROM (SELECT *, unnest([10, 25, 50, 100]) AS radius_m FROM subjects) LEFT JOIN smallest_buffers USING (ind, night)
