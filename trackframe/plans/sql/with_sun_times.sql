-- Reads moments(ts, lat, lon, ...) and adds the four sun times.
WITH solar AS (
    SELECT t AS fix, 0.0009e0 - lon / 360 + round(epoch_us(ts) / 86400e6 - 10957.5e0 - 0.0009e0 + lon / 360) AS s,
           radians(357.5291e0 + 0.98560028e0 * s) AS m,
           m + radians(1.9148 * sin(m) + 0.02 * sin(2 * m) + 0.0003 * sin(3 * m) + 282.9372) AS l,
           asin(sin(radians(23.4397)) * sin(l)) AS d,
           (s + 0.0053 * sin(m) - 0.0069 * sin(2 * l) + 10957.5) * 86400 AS noon,
           [(sin(radians(h)) - sin(radians(lat)) * sin(d)) / (cos(radians(lat)) * cos(d)) FOR h IN [-12, -0.3]]
                  AS cosines
    FROM moments t
)
SELECT fix.*, noon - w[1] AS dawn_s, noon - w[2] AS sunrise_end_s, noon + w[2] AS sunset_start_s, noon + w[1] AS dusk_s
FROM (SELECT *, [acos(if(abs(c) <= 1, c, NULL)) / (2 * pi()) * 86400 FOR c IN cosines] AS w FROM solar)
