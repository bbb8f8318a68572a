WITH hourly AS MATERIALIZED (FROM $resample_hourly WHERE x IS NOT NULL), together AS (
    SELECT ind_a, ind_b, count(*) AS hours_together, count(DISTINCT hour_ts::DATE) AS days_together
    FROM $dyads_of GROUP BY ALL
), tracked AS (
    SELECT a.ind AS ind_a, b.ind AS ind_b, count(*) AS hours_both
    FROM hourly a JOIN hourly b USING (hour_ts) GROUP BY ALL
)
SELECT *, hours_together / hours_both AS association FROM together JOIN tracked USING (ind_a, ind_b)
