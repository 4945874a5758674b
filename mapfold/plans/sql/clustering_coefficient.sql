WITH edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
),
triangles AS (
    SELECT x.u AS a, x.v AS b, y.v AS c
    FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v
),
deg AS (SELECT x AS vertex, count(*) AS degree FROM (SELECT u AS x FROM edges UNION ALL SELECT v FROM edges) GROUP BY x),
t AS (SELECT x AS vertex, count(*) AS triangles FROM (SELECT a AS x FROM triangles UNION ALL SELECT b FROM triangles UNION ALL SELECT c FROM triangles) GROUP BY x)
SELECT d.vertex, d.degree, coalesce(t.triangles, 0) AS triangles,
       coalesce(t.triangles, 0) / (d.degree * (d.degree - 1) / 2.0) AS coefficient
FROM deg d LEFT JOIN t USING (vertex) WHERE d.degree >= 2
