WITH distances AS (SELECT 30 AS eps)
SELECT ind, c, area_year, npoints, ndays, cooccur, area_m2, hull FROM $ranks_by_distance WHERE area_rank = 1
