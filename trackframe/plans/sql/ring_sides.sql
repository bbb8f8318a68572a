-- Reads rings(g, ring) and lists each ring's sides, with its first vertex x0, y0.
SELECT g, i, ring[1].x AS x0, ring[1].y AS y0, ring[i].x AS x1, ring[i].y AS y1,
       ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
FROM (SELECT g, ring, generate_subscripts(ring, 1) AS i FROM rings)
