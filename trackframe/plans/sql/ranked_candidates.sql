WITH distances AS (SELECT 30 AS eps)
SELECT ind, area_rank, c, area_year, npoints, ndays, cooccur, hull FROM $ranks_by_distance
