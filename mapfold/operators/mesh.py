"""Triangle meshes: face cleaning, side checks and corner-color classes.

Faces arrive as ``a, b, c`` corner ids in any rotation or orientation. Cleaning
sorts the corners, drops faces with a NULL or repeated corner and merges faces
with the same corners, whatever their face id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfold.operators.components import merge_components, star_links
from mapfold.operators.graph import triangle_sides


def sorted_corners(a: Column, b: Column, c: Column) -> tuple[Column, Column, Column]:
    """The corners in ascending order (NULL-free input)."""
    lo = F.least(a, b, c)
    hi = F.greatest(a, b, c)
    mid = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    return lo, mid, hi


def _kept_faces(faces: DataFrame) -> DataFrame:
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    ok = a.isNotNull() & b.isNotNull() & c.isNotNull() & (a != b) & (a != c) & (b != c)
    lo, mid, hi = sorted_corners(a, b, c)
    return faces.where(ok).select(lo.alias("a"), mid.alias("b"), hi.alias("c"), *[
        x for x in faces.columns if x not in ("a", "b", "c")
    ])


def clean_faces(faces: DataFrame) -> DataFrame:
    """``a, b, c, mesh_id, faces``: one row per distinct triangle.

    ``faces`` is the number of kept input rows giving the triangle (repeated rows
    each time) and ``mesh_id`` the smallest mesh id among them.
    """
    return _kept_faces(faces).groupBy("a", "b", "c").agg(
        F.min("mesh_id").alias("mesh_id"), F.count(F.lit(1)).alias("faces")
    )


def distinct_triangles(faces: DataFrame) -> DataFrame:
    """``a, b, c``: the distinct clean triangles of raw faces."""
    return _kept_faces(faces.select("a", "b", "c")).distinct()


def overshared_sides(triangles: DataFrame, limit: int = 2) -> DataFrame:
    """``u, v, faces`` for sides lying on more than ``limit`` distinct triangles."""
    return (
        triangle_sides(triangles.select("a", "b", "c"))
        .groupBy("u", "v")
        .agg(F.count(F.lit(1)).alias("faces"))
        .where(F.col("faces") > limit)
    )


def surface_pieces(faces: DataFrame) -> DataFrame:
    """``mesh_id, piece, faces``: the pieces of each mesh whose faces hang together through shared sides.

    ``piece`` is the smallest face id in the piece and ``faces`` its number of distinct
    triangles. However many faces lie on a side, each is linked only to the one with the smallest id.
    """
    key = ["mesh_id", "a", "b", "c"]
    triangles = _kept_faces(faces.select("face_id", *key)).groupBy(*key).agg(F.min("face_id").alias("id")).checkpoint()
    sides = triangle_sides(triangles, keep=("mesh_id", "id"))
    first = sides.groupBy("mesh_id", "u", "v").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = sides.join(first, ["mesh_id", "u", "v"]).select("a", F.col("id").alias("b"))
    pieces = merge_components(triangles.select("id", F.col("id").alias("component")), links)
    return (
        triangles.select("id", "mesh_id")
        .join(pieces, "id")
        .groupBy("mesh_id", F.col("component").alias("piece"))
        .agg(F.count(F.lit(1)).alias("faces"))
    )


def turn_faces(faces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faces turned so that neighbors run round in the same sense, and the pieces where that is impossible.

    The first result has ``mesh_id, a, b, c, agreed`` for each distinct face of a mesh: ``a`` is its smallest
    corner, and it runs from ``a`` to ``b`` to ``c``. Two faces are neighbors if they alone share a side; they agree if
    they run along it in opposite directions. The first face of a piece, by its ascending corners,
    keeps them ascending. So does every face of a piece that can't agree, such as a Moebius strip.

    The second result has ``mesh_id, a, b, c, faces``: the first face of each such piece, and its number of faces.
    """
    key = ["mesh_id", "a", "b", "c"]
    triangles = _kept_faces(faces.select(*key)).distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # With ascending corners a face runs upwards along two sides and downwards from c to a.
    upwards = F.when((F.col("u") == F.col("a")) & (F.col("v") == F.col("c")), 0).otherwise(1)
    sides = triangle_sides(triangles, keep=("mesh_id", "id", "a", "c")).withColumn("upwards", upwards)
    shared = sides.groupBy("mesh_id", "u", "v").agg(
        F.min("id").alias("one"), F.max("id").alias("other"), F.count(F.lit(1)).alias("n"), F.sum("upwards").alias("upwards")
    )
    stars = star_links(shared.where("n = 2").select(F.col("one").alias("a"), F.col("other").alias("b"), (F.col("upwards") != 1).cast("int").alias("flip")))
    stars = stars.select(F.col("a").alias("id"), F.col("b").alias("piece"), "flip", "clash")
    placed = triangles.join(stars, "id", "left").select(
        *key, F.coalesce("piece", "id").alias("piece"), F.coalesce("flip", F.lit(0)).alias("flip"), F.coalesce("clash", F.lit(False)).alias("clash")
    )
    pieces = placed.groupBy("piece").agg(
        F.min(F.struct(*key, "flip")).alias("first"), (~F.bool_or("clash")).alias("agreed"), F.count(F.lit(1)).alias("faces")
    ).checkpoint()
    turned = F.col("agreed") & (F.col("flip") != F.col("first.flip"))
    b, c = F.when(turned, F.col("c")).otherwise(F.col("b")), F.when(turned, F.col("b")).otherwise(F.col("c"))
    found = placed.join(pieces, "piece").select("mesh_id", "a", b.alias("b"), c.alias("c"), "agreed")
    return found, pieces.where("not agreed").select("first.mesh_id", "first.a", "first.b", "first.c", "faces")


def corner_color_classes(triangles: DataFrame, colors: DataFrame, id_col: str = "vertex_id") -> DataFrame:
    """``a, b, c, n_colors``: how many distinct colors the three corners show.

    ``n_colors`` is NULL when a corner has no color row or a NULL color. Each
    corner is a left join on the (unique) vertex id.
    """
    out = triangles.select("a", "b", "c")
    for corner in ("a", "b", "c"):
        paint = colors.select(F.col(id_col).alias(f"_v{corner}"), F.col("color").alias(f"_c{corner}"))
        out = out.join(paint, F.col(corner) == F.col(f"_v{corner}"), "left").drop(f"_v{corner}")
    ca, cb, cc = F.col("_ca"), F.col("_cb"), F.col("_cc")
    n = F.when(
        ca.isNotNull() & cb.isNotNull() & cc.isNotNull(), F.size(F.array_distinct(F.array(ca, cb, cc)))
    )
    return out.select("a", "b", "c", n.cast("int").alias("n_colors"))
