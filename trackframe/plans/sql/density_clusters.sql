-- Reads members(g, id, eps, x, y, ...), with id unique and in numbering order, and adds c and core.
WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM members a JOIN members b
    ON a.g = b.g AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.eps * a.eps
), cores AS MATERIALIZED (
    SELECT id FROM near GROUP BY id HAVING count(*) >= 3
), links AS MATERIALIZED (
    SELECT * FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)
), reached(seed, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT seed, other FROM reached JOIN links USING (id) WHERE other > seed
), seeds AS (
    SELECT near.id, min(seed) AS seed
    FROM near JOIN (SELECT id AS other, min(seed) AS seed FROM reached GROUP BY id) USING (other)
    GROUP BY near.id
)
SELECT members.*, if(seed IS NULL, -1, dense_rank() OVER (PARTITION BY g ORDER BY seed NULLS LAST) - 1) AS c,
       id IN (FROM cores) AS core
FROM members LEFT JOIN seeds USING (id)
