WITH urban AS MATERIALIZED (FROM $night_roosts WHERE cohort NOT IN ('RESCUE', 'RURAL')), wintering AS (
    SELECT *, year(night - INTERVAL 6 MONTH) AS season FROM urban WHERE month(night) NOT BETWEEN 4 AND 8
), population AS (
    SELECT ind, a.night, a.x, a.y FROM wintering a JOIN wintering b USING (ind, season)
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 900 GROUP BY ALL HAVING count(*) >= 3
)
SELECT cohort, ind, count(*) AS n_nights, sum(communal)::BIGINT AS n_communal, avg(communal) AS communal_rate
FROM $buffer_matches WHERE radius_m = 25 GROUP BY ALL
