WITH RECURSIVE
edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
),
triangles AS (
    SELECT x.u AS a, x.v AS b, y.v AS c
    FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v
),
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
SELECT color, count(*) AS triangles FROM colored GROUP BY color
