WITH tracks AS $clean_tracks
SELECT area_id, ind, ts, year(ts) IS NOT DISTINCT FROM area_year AS same_year
FROM $tracks_in_areas JOIN areas USING (area_id)
