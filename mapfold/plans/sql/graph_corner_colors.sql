WITH RECURSIVE
edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
),
triangles AS (
    SELECT x.u AS a, x.v AS b, y.v AS c
    FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v
),
sides AS (
    SELECT a AS u, b AS v FROM triangles
    UNION ALL SELECT a, c FROM triangles
    UNION ALL SELECT b, c FROM triangles
),
items AS (SELECT DISTINCT CAST(u AS VARCHAR) AS id FROM sides UNION SELECT DISTINCT CAST(v AS VARCHAR) FROM sides),
links AS (
    SELECT DISTINCT CAST(u AS VARCHAR) AS id, CAST(v AS VARCHAR) AS other FROM sides
    UNION SELECT DISTINCT CAST(v AS VARCHAR), CAST(u AS VARCHAR) FROM sides
),
earlier AS (SELECT id, other FROM links WHERE (md5(other), other) < (md5(id), id)),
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
SELECT CAST(id AS BIGINT) AS id, color FROM colored
