WITH revised AS $merge_fix_revisions
FROM (WITH fixes AS (FROM revised) FROM $daily_range)
