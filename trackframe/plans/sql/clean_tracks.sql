SELECT * EXCLUDE (removed_by) FROM $spike_verdicts WHERE removed_by IS NULL
