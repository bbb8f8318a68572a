WITH stays AS MATERIALIZED (
    SELECT *, first_ts::DATE AS utc_date, epoch_us(last_ts) - epoch_us(first_ts) AS micros FROM $daytime_stops
), habits AS (
    SELECT ind, site_no, count(*) AS n_stops, sum(micros) AS spent, list_sort(list(DISTINCT utc_date)) AS dates
    FROM stays WHERE site_no >= 0 GROUP BY ALL
)
SELECT ind, site_no, n_stops, len(dates) AS n_days, spent / 3600e6 AS hours,
       spent / (SELECT sum(micros) FROM stays s WHERE s.ind = h.ind) AS time_share,
       len(gaps) / (SELECT nullif(count(DISTINCT utc_date), 0) FROM stays s WHERE s.ind = h.ind AND utc_date > dates[1])
           AS return_rate,
       list_median(gaps)::DOUBLE AS median_gap_days, list_max(gaps)::INT AS longest_gap_days
FROM (SELECT *, [dates[i + 1] - dates[i] FOR i IN range(1, len(dates))] AS gaps FROM habits) h
