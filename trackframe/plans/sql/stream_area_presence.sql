WITH tracks AS $featurize_tracks
SELECT area_id, ind, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE) AS n_days,
       list_sort(list(DISTINCT ts::DATE))[3] AS regular_since
FROM $tracks_in_areas JOIN areas USING (area_id) WHERE year(ts) = area_year GROUP BY ALL
