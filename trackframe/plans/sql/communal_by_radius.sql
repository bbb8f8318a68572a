WITH urban AS MATERIALIZED (FROM $night_roosts WHERE cohort NOT IN ('RESCUE', 'RURAL')), population AS (FROM urban)
FROM $buffer_matches
