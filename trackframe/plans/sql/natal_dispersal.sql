WITH rings AS (
    SELECT ind AS g, hull AS ring FROM $natal_territories
), probes AS (
    SELECT ind AS g, night, x, y FROM $night_roosts
)
SELECT g AS ind, date_trunc('month', night)::DATE AS month_start, count(*) AS n_nights,
       count(*) FILTER (metres <= 30) AS n_home, max(night) FILTER (metres <= 30) AS last_home_night,
       median(metres) AS median_dist_m, max(metres) AS max_dist_m
FROM (SELECT *, if(dist_m <= 0.001, 0, dist_m) AS metres FROM $ring_distances) GROUP BY ALL
