SELECT ind, ts - INTERVAL 12 HOUR AS shifted_ts, * EXCLUDE (ind, ts) FROM $territorial_season
WHERE cohort IN ('2020', '2021', '2022', '2024') AND age = 0 AND sunpos = 'night'
