SELECT site_no, count(*) AS n_roosts, count(DISTINCT ind) AS n_individuals, count(DISTINCT night) AS n_nights,
       max(that_night) AS peak_individuals, avg(x) AS x, avg(y) AS y
FROM (SELECT *, count(*) OVER (PARTITION BY site_no, night) AS that_night FROM $roosts_at_sites)
GROUP BY site_no
