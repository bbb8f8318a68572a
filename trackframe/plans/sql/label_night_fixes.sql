WITH nights AS MATERIALIZED (
    SELECT *, ((epoch_us(shifted_ts) - epoch_us(min(shifted_ts) OVER (PARTITION BY ind))) // 86400000000)::INT
           AS elapsed
    FROM $juvenile_nights
), rings AS MATERIALIZED (
    SELECT {ind: ind, c: c} AS g, ind, area_rank, hull AS ring FROM $ranked_candidates
), probes AS (
    SELECT g, ind, shifted_ts, area_rank, x, y FROM nights JOIN rings USING (ind)
)
SELECT ind, shifted_ts, area_rank, elapsed AS days_since_first
FROM nights LEFT JOIN (FROM $ring_distances WHERE held) USING (ind, shifted_ts)
