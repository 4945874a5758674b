"""The public operator signatures on small made-up inputs."""

from __future__ import annotations

from mapfold import api


def test_extract_with_other_fields(spark):
    df = spark.createDataFrame([("x 10.0.0.1 y 10.0.0.2",), ("x 10.0.0.1 y 300.0.0.2",), ("short",)], "line string")
    pairs, rejects = api.extract_ip_pairs(df, src_field=1, dst_field=3)
    assert [(r.src_ip, r.dst_ip) for r in pairs.collect()] == [("10.0.0.1", "10.0.0.2")]
    assert rejects.count() == 2
    pairs, rejects = api.extract_ip_pairs(spark.createDataFrame([("1.1.1.1 2.2.2.2",)], "line string"))
    assert pairs.count() == 1 and rejects.count() == 0


def test_triangle_pipeline(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 1)], "u long, v long")
    tri = api.list_triangles(edges)
    assert sorted(tuple(r) for r in tri.collect()) == [(1, 2, 3), (1, 3, 4)]
    corners = api.color_corners(tri)
    classes = api.classify_triangles(tri, corners)
    assert {r.n_colors for r in classes.collect()} == {3}
    assert api.color_triangles(tri).count() == 2
