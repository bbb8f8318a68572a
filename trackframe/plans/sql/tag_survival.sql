WITH birds AS MATERIALIZED (
    SELECT cohort, (epoch_us(max(ts)) - epoch_us(min(ts))) // 604800000000 AS weeks,
           max(ts) < max(max(ts)) OVER () - INTERVAL 180 DAY AS ended
    FROM $clean_tracks GROUP BY ind, cohort
), exits AS (
    SELECT cohort, week, count(*) FILTER (weeks = week AND ended) AS n_ended,
           count(*) FILTER (weeks = week AND NOT ended) AS n_censored, count(*) FILTER (weeks >= week) AS n_at_risk
    FROM (SELECT DISTINCT cohort, weeks AS week FROM birds) JOIN birds USING (cohort) GROUP BY ALL
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY cohort ORDER BY week) AS survival FROM exits
