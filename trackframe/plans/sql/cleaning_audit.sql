WITH verdicts AS (
    SELECT count(*) AS n, count(*) FILTER (removed_by = 'speed') AS fast, count(removed_by) AS spikes
    FROM $spike_verdicts
), passes AS (
    SELECT raw_id IS NOT NULL AND ts IS NOT NULL AS keyed, keyed AND protocol IS DISTINCT FROM 'SMS' AS sent,
           sent AND left(raw_id, 4) != '[FRP' AS studied, studied AND (tag_lost IS NULL OR ts <= tag_lost) AS worn
    FROM fixes LEFT JOIN individuals ON left(raw_id, 4) = ind
), remaining AS (
    SELECT [count(*), count(*) FILTER (keyed), count(*) FILTER (sent), count(*) FILTER (studied),
           count(*) FILTER (worn)]
           || (SELECT [n, n - fast, n - spikes] FROM verdicts) AS counts
    FROM passes
)
SELECT i::INT AS step_no,
       ['missing_key', 'sms', 'excluded_id', 'lost_tag', 'repeated_key', 'speed', 'distance'][i] AS rule_name,
       counts[i] AS rows_in, counts[i] - counts[i + 1] AS rows_removed, counts[i + 1] AS rows_out
FROM (SELECT counts, unnest(range(1, 8)) AS i FROM remaining)
