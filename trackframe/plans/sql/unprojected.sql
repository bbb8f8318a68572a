-- Reads plane(x, y, ...) in EPSG:27571 and adds lon, lat. The latitude comes from the series in the conformal one.
WITH geodetic AS (
    SELECT p AS source, 1 - (6356515e0 / 6378249.2e0) ** 2 AS e2,
           x - 600000 AS u, 5457616.679506e0 - (y - 1200000) AS v,
           pi() / 2 - 2 * atan((sqrt(u * u + v * v) / 11603796.988257e0) ** (1 / sin(radians(49.5)))) AS chi,
           chi + (e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360) * sin(2 * chi)
               + (7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520) * sin(4 * chi)
               + (7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120) * sin(6 * chi)
               + 4279 * e2 ** 4 / 161280 * sin(8 * chi) AS phi,
           radians(2.33722917e0) + atan2(u, v) / sin(radians(49.5)) AS lam
    FROM plane p
), geocentric AS (
    SELECT source, 6378249.2e0 / sqrt(1 - e2 * sin(phi) ** 2) AS nu,
           nu * cos(phi) * cos(lam) - 168 AS gx, nu * cos(phi) * sin(lam) - 60 AS gy,
           nu * (1 - e2) * sin(phi) + 320 AS gz,
           6378137e0 AS a, a * (1 - 1 / 298.257223563e0) AS b,
           sqrt(gx * gx + gy * gy) AS p, atan2(gz * a, p * b) AS q
    FROM geodetic
)
SELECT source.*, degrees(atan2(gy, gx)) AS lon,
       degrees(atan2(gz + (a * a - b * b) / b * sin(q) ** 3, p - (a * a - b * b) / a * cos(q) ** 3)) AS lat
FROM geocentric
