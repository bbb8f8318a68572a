SELECT ind, c, count(*) AS npoints, count(DISTINCT shifted_ts::DATE) AS ndays, count(*) FILTER (core) AS ncore,
       ndays >= 3 AND ncore >= 9 AS candidate
FROM $night_cluster_labels WHERE c >= 0 GROUP BY ind, c
