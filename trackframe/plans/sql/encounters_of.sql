-- Reads tracks, featurized or clean.
WITH slotted AS MATERIALIZED (SELECT *, epoch_us(ts) // 600000000 AS slot FROM tracks)
SELECT a.ind AS ind_a, a.ts AS ts_a, b.ind AS ind_b, b.ts AS ts_b, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS dist_m
FROM (SELECT * REPLACE (slot + unnest([-1, 0, 1]) AS slot) FROM slotted) a JOIN slotted b USING (slot)
WHERE a.ind < b.ind AND dist_m <= 25 AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600000000
