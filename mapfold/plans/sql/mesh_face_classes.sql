WITH faces AS (
    SELECT least(a, b, c) AS a,
           greatest(least(a, b), least(greatest(a, b), c)) AS b,
           greatest(a, b, c) AS c,
           mesh_id
    FROM mesh_faces
    WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND a <> b AND a <> c AND b <> c
),
triangles AS (SELECT DISTINCT a, b, c FROM faces)
SELECT t.a, t.b, t.c,
       CASE WHEN ca.color IS NOT NULL AND cb.color IS NOT NULL AND cc.color IS NOT NULL
            THEN CAST(len(list_distinct([ca.color, cb.color, cc.color])) AS INTEGER) END AS n_colors
FROM triangles t
LEFT JOIN vertex_colors ca ON ca.vertex_id = t.a
LEFT JOIN vertex_colors cb ON cb.vertex_id = t.b
LEFT JOIN vertex_colors cc ON cc.vertex_id = t.c
