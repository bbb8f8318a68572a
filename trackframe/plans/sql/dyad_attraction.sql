WITH hourly AS MATERIALIZED (FROM $resample_hourly WHERE x IS NOT NULL), common AS MATERIALIZED (
    SELECT ind_a, ind_b, a.hour_ts, strftime(a.hour_ts, '%Y-%m %H') AS slot,
           a.x AS x_a, a.y AS y_a, b.x AS x_b, b.y AS y_b
    FROM (SELECT DISTINCT ind_a, ind_b FROM $dyads_of)
    JOIN hourly a ON a.ind = ind_a JOIN hourly b ON b.ind = ind_b AND a.hour_ts = b.hour_ts
), cells AS (
    SELECT ind_a, ind_b, slot, p.hour_ts AS own, q.hour_ts AS other,
           (sqrt((p.x_a - q.x_b) ** 2 + (p.y_a - q.y_b) ** 2) <= 25)::INT AS near
    FROM common p JOIN common q USING (ind_a, ind_b, slot)
), centred AS (
    SELECT *, (near - avg(near) OVER (PARTITION BY ind_a, ind_b, slot, own))
              - (avg(near) OVER (PARTITION BY ind_a, ind_b, slot, other)
                 - avg(near) OVER (PARTITION BY ind_a, ind_b, slot)) AS residual
    FROM cells
), slots AS (
    SELECT ind_a, ind_b, sum(near) FILTER (own = other) AS met, count(DISTINCT own) AS n, sum(near) / n AS mean,
           sum(residual ** 2) / greatest(n - 1, 1) AS spread
    FROM centred GROUP BY ind_a, ind_b, slot
)
SELECT ind_a, ind_b, sum(met)::BIGINT AS hours_together, sum(mean) AS expected_hours, sqrt(sum(spread)) AS sd_hours,
       hours_together / expected_hours AS attraction
FROM slots GROUP BY ind_a, ind_b
