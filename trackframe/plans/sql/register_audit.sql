WITH events AS MATERIALIZED (
    SELECT DISTINCT event_id, raw_id, left(raw_id, 4) AS ind, make_timestamp(epoch_us(ts)) AS seen, tag_id
    FROM fixes WHERE ts IS NOT NULL AND left(raw_id, 4) != '[FRP'
), likely AS (
    SELECT stranger.ind, known.ind AS likely_ind
    FROM (SELECT DISTINCT ind, tag_id FROM events ANTI JOIN individuals USING (ind)) stranger
    JOIN (FROM events SEMI JOIN individuals USING (ind)) known USING (tag_id)
    GROUP BY stranger.ind, known.ind
    QUALIFY row_number() OVER (PARTITION BY stranger.ind ORDER BY count(*) DESC, known.ind) = 1
)
SELECT ind, count(individuals.ind) > 0 AS registered, count(event_id) AS n_events, count(DISTINCT raw_id) AS n_labels,
       count(DISTINCT tag_id) AS n_tags, count(*) FILTER (seen::DATE < ringed) AS n_before_ringed,
       count(*) FILTER (epoch_us(seen) > epoch_us(tag_lost)) AS n_after_lost,
       count(*) FILTER (seen < make_date(birthyear, 5, 1)) AS n_before_birth, min(likely_ind) AS likely_ind
FROM events FULL JOIN individuals USING (ind) LEFT JOIN likely USING (ind) GROUP BY ALL
