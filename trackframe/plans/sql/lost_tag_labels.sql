WITH register AS (FROM individuals)
SELECT ind, ts::DATE AS utc_date,
       if(count(register.ind) = 0, NULL, coalesce(bool_and(epoch_us(ts) > epoch_us(tag_lost)), false)) AS lost
FROM (WITH individuals AS (FROM register LIMIT 0) FROM $load_tracks) LEFT JOIN register USING (ind)
WHERE lat IS NOT NULL GROUP BY ALL
