WITH distances AS (SELECT 30 AS eps) SELECT * EXCLUDE (g, eps) FROM $areas_by_distance
