WITH distances AS (SELECT 30 AS eps) SELECT ind, shifted_ts, c, core FROM $clusters_by_distance
