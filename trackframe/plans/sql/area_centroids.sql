WITH rings AS $usable_rings, plane AS $ring_centres
SELECT area_id, area_m2, x, y, lon, lat FROM areas LEFT JOIN $unprojected ON area_id = g
