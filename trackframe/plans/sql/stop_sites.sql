WITH stays AS (
    SELECT *, epoch_us(last_ts) - epoch_us(first_ts) AS micros, sum(micros) OVER (PARTITION BY site_no, ind) AS own
    FROM $daytime_stops WHERE site_no >= 0
), plane AS (
    SELECT site_no, count(*) AS n_stops, count(DISTINCT ind) AS n_individuals,
           count(DISTINCT (ind, first_ts::DATE)) AS n_bird_days, sum(micros) / 3600e6 AS hours,
           min(first_ts)::DATE AS first_date, max(first_ts)::DATE AS last_date,
           first(ind ORDER BY own DESC, ind) AS main_user, max(own) / sum(micros) AS main_share,
           avg(x) AS x, avg(y) AS y
    FROM stays GROUP BY site_no
)
FROM $unprojected
