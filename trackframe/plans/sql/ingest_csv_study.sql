WITH fixes AS (FROM $read_fix_exports WHERE status = 'ok'),
     individuals AS (FROM $read_register_sheets WHERE status = 'ok')
FROM $clean_tracks
