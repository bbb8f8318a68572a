WITH edited AS $merge_register_edits
SELECT ind, ts, CASE WHEN n.ts IS NULL THEN 'removed' WHEN o.ts IS NULL THEN 'added' ELSE 'relabelled' END AS outcome,
       o.cohort AS old_cohort, n.cohort AS new_cohort, o.age AS old_age, n.age AS new_age
FROM $clean_tracks o FULL JOIN (WITH individuals AS (FROM edited) FROM $clean_tracks) n USING (ind, ts)
WHERE o.ts IS NULL OR n.ts IS NULL OR o.cohort IS DISTINCT FROM n.cohort OR o.age IS DISTINCT FROM n.age
