-- Reads positions(lat, lon, ...) and adds x, y in EPSG:27571.
WITH geocentric AS (
    SELECT p AS source,
           6378137 / sqrt(1 - 0.0066943799901413165e0 * sin(radians(lat)) ** 2) AS nu,
           nu * cos(radians(lat)) * cos(radians(lon)) + 168 AS gx,
           nu * cos(radians(lat)) * sin(radians(lon)) + 60 AS gy,
           nu * (1 - 0.0066943799901413165e0) * sin(radians(lat)) - 320 AS gz
    FROM positions p
), conic AS (
    SELECT source, 6378249.2e0 AS a, 6356515e0 AS b, sqrt(1 - (b / a) ** 2) AS e,
           sqrt(gx * gx + gy * gy) AS p, atan2(gz * a, p * b) AS q,
           atan2(gz + e * e / (1 - e * e) * b * sin(q) ** 3, p - e * e * a * cos(q) ** 3) AS phi,
           radians(49.5) AS phi0, sin(phi0) AS n,
           tan(pi() / 4 - phi / 2) / ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2) AS t,
           tan(pi() / 4 - phi0 / 2) / ((1 - e * n) / (1 + e * n)) ** (e / 2) AS t0,
           a * 0.999877341e0 * cos(phi0) / sqrt(1 - e * e * n * n) / n AS r0,
           r0 * (t / t0) ** n AS r,
           n * (atan2(gy, gx) - radians(2.33722917e0)) AS theta
    FROM geocentric
)
SELECT source.*, 600000 + r * sin(theta) AS x, 1200000 + r0 - r * cos(theta) AS y FROM conic
