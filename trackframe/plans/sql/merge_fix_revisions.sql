WITH newest AS (FROM fix_revisions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY revision_id DESC) = 1)
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM (
    SELECT event_id, raw_id, ts, lat, lon, battery, protocol, revision_id FROM newest WHERE NOT withdrawn
    UNION
    SELECT event_id, raw_id, ts, lat, lon, battery, protocol, NULL FROM fixes ANTI JOIN newest USING (event_id)
)
