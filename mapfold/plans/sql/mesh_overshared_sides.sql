WITH faces AS (
    SELECT least(a, b, c) AS a,
           greatest(least(a, b), least(greatest(a, b), c)) AS b,
           greatest(a, b, c) AS c,
           mesh_id
    FROM mesh_faces
    WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND a <> b AND a <> c AND b <> c
),
triangles AS (SELECT DISTINCT a, b, c FROM faces)
SELECT u, v, count(*) AS faces FROM (
    SELECT a AS u, b AS v FROM triangles UNION ALL SELECT a, c FROM triangles UNION ALL SELECT b, c FROM triangles
) GROUP BY u, v HAVING count(*) > 2
