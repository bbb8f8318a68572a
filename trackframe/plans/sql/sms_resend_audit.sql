SELECT ind, count(*) AS n_sms, count(*) FILTER (resent) AS n_resent, n_sms - n_resent AS n_lost,
       median(delay_h) AS median_delay_h
FROM (
    SELECT left(raw_id, 4) AS ind, ts, bool_or(protocol IS DISTINCT FROM 'SMS') AS resent,
           (epoch_us(min(received_at) FILTER (protocol IS DISTINCT FROM 'SMS'))
            - epoch_us(min(received_at) FILTER (protocol = 'SMS'))) / 3600e6 AS delay_h
    FROM fixes WHERE raw_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING bool_or(protocol = 'SMS')
)
GROUP BY ind
