SELECT ind, (reach - avg(reach) OVER ()) / stddev_pop(reach) OVER () AS z_range,
       (shift - avg(shift) OVER ()) / stddev_pop(shift) OVER () AS z_shift,
       (social - avg(social) OVER ()) / stddev_pop(social) OVER () AS z_social
FROM (SELECT ind, ln(1 + median(range_m)) AS reach FROM $daily_range WHERE range_m IS NOT NULL GROUP BY ind)
JOIN (SELECT ind, ln(1 + median(shift_m)) AS shift FROM $roost_shifts WHERE gap_nights = 1 GROUP BY ind) USING (ind)
JOIN (SELECT ind, avg((n_mates > 0)::INT) AS social FROM $same_night_roost_mates GROUP BY ind) USING (ind)
