WITH tracks AS MATERIALIZED (
    SELECT *, if(age = 0, 'juvenile', 'adult') AS age_class, count(*) OVER (PARTITION BY age_class, sunpos) AS total
    FROM $clean_tracks WHERE x IS NOT NULL
), habitats AS (
    SELECT DISTINCT ind, ts, coalesce(nullif(
        translate(trim(habitat, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
               'unknown') AS kind
    FROM $tracks_in_areas JOIN areas USING (area_id)
)
SELECT coalesce(kind, 'unmapped') AS habitat, age_class, sunpos, count(*) AS n_fixes,
       count(DISTINCT ind) AS n_individuals, count(*) / max(total) AS fix_share
FROM tracks LEFT JOIN habitats USING (ind, ts) GROUP BY ALL
