SELECT area_id AS g, ring FROM areas
WHERE list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN ring])
