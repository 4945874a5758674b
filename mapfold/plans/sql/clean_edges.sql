WITH edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
),
triangles AS (
    SELECT x.u AS a, x.v AS b, y.v AS c
    FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v
)
SELECT u, v FROM edges
