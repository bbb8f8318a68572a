WITH wintering AS MATERIALIZED (
    SELECT ind, year(night - INTERVAL 6 MONTH)::INT AS winter, night, x, y
    FROM $night_roosts WHERE month(night) NOT BETWEEN 4 AND 8
)
SELECT a.ind, a.winter, count(DISTINCT a.night) AS n_nights, count(DISTINCT b.night) AS n_nights_before,
       count(DISTINCT a.night) FILTER ((a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 900) AS n_returned,
       n_returned / n_nights AS fidelity
FROM wintering a JOIN wintering b ON a.ind = b.ind AND b.winter = a.winter - 1
GROUP BY a.ind, a.winter
