SELECT 'clean_tracks' AS output_name, count(*) AS n_rows, count(DISTINCT ind) AS n_individuals FROM $clean_tracks
UNION ALL SELECT 'resample_hourly', count(*), count(DISTINCT ind) FROM $resample_hourly
UNION ALL SELECT 'night_roosts', count(*), count(DISTINCT ind) FROM $night_roosts
UNION ALL SELECT 'communal_roost_nights', count(*), count(DISTINCT ind) FROM $communal_roost_nights
UNION ALL SELECT 'first_winter_roosting', count(*), count(DISTINCT ind) FROM $first_winter_roosting
UNION ALL SELECT 'territorial_season', count(*), count(DISTINCT ind) FROM $territorial_season
UNION ALL SELECT 'juvenile_nights', count(*), count(DISTINCT ind) FROM $juvenile_nights
UNION ALL SELECT 'ranked_candidates', count(*), count(DISTINCT ind) FROM $ranked_candidates
UNION ALL SELECT 'natal_territories', count(*), count(DISTINCT ind) FROM $natal_territories
UNION ALL SELECT 'daily_range', count(*), count(DISTINCT ind) FROM $daily_range
