SELECT ind, max(ts) AS last_ts, max(ts) FILTER (lat IS NOT NULL) AS located_ts, arg_max(lat, ts) AS lat,
       arg_max(lon, ts) AS lon, arg_max(battery, ts) AS battery,
              max(ts) < max(max(ts)) OVER () - INTERVAL 72 HOUR AS silent
FROM $load_tracks GROUP BY ind
