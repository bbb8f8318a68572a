WITH moves AS (
    SELECT ind, night, (night - lag(night) OVER w)::INT AS gap_nights,
           sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS shift_m
    FROM $night_roosts WINDOW w AS (PARTITION BY ind ORDER BY night)
), stays AS (
    SELECT *, (1 + count(*) FILTER (gap_nights > 1 OR shift_m > 30) OVER (PARTITION BY ind ORDER BY night))::INT
           AS stay_no
    FROM moves
)
SELECT *, count(*) OVER (PARTITION BY ind, stay_no) AS stay_nights FROM stays
