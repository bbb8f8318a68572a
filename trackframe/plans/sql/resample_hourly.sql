SELECT * EXCLUDE (limit_minutes) FROM $hours_by_limit WHERE limit_minutes = 30
