WITH RECURSIVE
faces AS (
    SELECT least(a, b, c) AS a,
           greatest(least(a, b), least(greatest(a, b), c)) AS b,
           greatest(a, b, c) AS c,
           mesh_id
    FROM mesh_faces
    WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND a <> b AND a <> c AND b <> c
),
triangles AS (SELECT DISTINCT a, b, c FROM faces),
items AS (SELECT a, b, c, concat(a, '-', b, '-', c) AS id FROM triangles),
sides AS (
    SELECT a AS u, b AS v, id FROM items
    UNION ALL SELECT a, c, id FROM items
    UNION ALL SELECT b, c, id FROM items
),
earlier AS (
    SELECT DISTINCT p.id, q.id AS other
    FROM sides p JOIN sides q ON p.u = q.u AND p.v = q.v
    WHERE (md5(q.id), q.id) < (md5(p.id), p.id)
),
colored(id, color) USING KEY (id) AS (
    SELECT id, 0 FROM items WHERE id NOT IN (SELECT id FROM earlier)
    UNION ALL
    SELECT id, CAST(list_min(list_filter(range(0, len(used) + 1),
                                         lambda k: NOT list_contains(used, k))) AS INTEGER)
    FROM (SELECT e.id, list(p.color) AS used
          FROM earlier e LEFT JOIN recurring.colored p ON p.id = e.other
          WHERE e.id NOT IN (SELECT id FROM recurring.colored)
          GROUP BY e.id HAVING count(*) = count(p.color))
)
SELECT i.a, i.b, i.c, c.color FROM items i JOIN colored c USING (id)
