"""Undirected graphs: edge cleaning, triangle listing and per-vertex / per-edge counts.

Triangles are found with the degree-ordered method: each edge points from the
endpoint of lower ``(degree, id)`` rank to the higher one, a triangle is a
two-step path ``p -> q -> r`` closed by the edge ``p -> r``, and it is found
exactly once. Out-degrees under that order are at most ``sqrt(2m)``, so the
paths number O(m^1.5) for m edges even when a few hubs touch everything
(Suri and Vassilvitskii, WWW 2011). Every step is an equi-join or an
aggregation; hot keys are left to adaptive execution's skew-join splitting.

Vertex ids may be of any orderable type (longs, address strings, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_edges(raw: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``u, v`` with ``u < v``, one row per undirected edge; NULL ends and self-loops dropped."""
    a, b = F.col(u), F.col(v)
    return (
        raw.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``vertex, degree`` for every vertex on a clean edge."""
    ends = edges.select(F.explode(F.array("u", "v")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def oriented_edges(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``src, dst``: each clean edge pointed from lower to higher ``(degree, id)`` rank.

    The null-safe joins keep the degrees' own partitioning from being used as it is:
    both sides are shuffled, and adaptive execution can then split a hub's edges.
    """
    degrees = vertex_degrees(edges) if degrees is None else degrees
    du = degrees.select(F.col("vertex").alias("at_u"), F.col("degree").alias("du"))
    dv = degrees.select(F.col("vertex").alias("at_v"), F.col("degree").alias("dv"))
    ranked = edges.join(du, F.col("u").eqNullSafe(F.col("at_u"))).join(dv, F.col("v").eqNullSafe(F.col("at_v")))
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return ranked.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
    )


def list_triangles(edges: DataFrame) -> DataFrame:
    """``a, b, c`` with ``a < b < c``: every triangle of a clean edge list, once."""
    oriented = oriented_edges(edges)
    first = oriented.select(F.col("src").alias("p"), F.col("dst").alias("q"))
    second = oriented.select(F.col("src").alias("q"), F.col("dst").alias("r"))
    closing = oriented.select(F.col("src").alias("p"), F.col("dst").alias("r"))
    paths = first.join(second, "q")
    closed = paths.join(closing, ["p", "r"], "left_semi")
    corners = F.array_sort(F.array("p", "q", "r"))
    return closed.select(corners[0].alias("a"), corners[1].alias("b"), corners[2].alias("c"))


def count_triangles(edges: DataFrame) -> DataFrame:
    """One row, ``triangles``: the number of triangles, counted without listing their corners."""
    oriented = oriented_edges(edges)
    first = oriented.select(F.col("src").alias("p"), F.col("dst").alias("q"))
    second = oriented.select(F.col("src").alias("q"), F.col("dst").alias("r"))
    closing = oriented.select(F.col("src").alias("p"), F.col("dst").alias("r"))
    closed = first.join(second, "q").select("p", "r").join(closing, ["p", "r"], "left_semi")
    return closed.agg(F.count(F.lit(1)).alias("triangles"))


def estimate_triangles(edges: DataFrame, fraction: float = 1.0, seed: int = 0) -> DataFrame:
    """One row, ``triangles_estimate``: the triangle count from a sample of the edges.

    Each clean edge is kept with probability ``fraction``, decided by a hash of
    the edge and ``seed`` (so reruns keep the same sample); a triangle
    survives when all three sides do, so the count of the sample divided by
    ``fraction ** 3`` is an unbiased estimate (Tsourakakis et al., KDD 2009).
    ``fraction = 1`` counts exactly. Sampling cuts the path work by about
    ``fraction ** 1.5`` for very large graphs.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if fraction < 1:
        bucket = F.pmod(F.xxhash64("u", "v", F.lit(seed)), F.lit(1_000_000))
        edges = edges.where(bucket < F.lit(int(round(fraction * 1_000_000))))
    counted = count_triangles(edges)
    return counted.select(
        F.round(F.col("triangles") / F.lit(fraction ** 3)).cast("long").alias("triangles_estimate")
    )


def triangles_per_vertex(edges: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """``vertex, degree, triangles`` for every vertex on a clean edge (0 triangles allowed)."""
    triangles = list_triangles(edges) if triangles is None else triangles
    corners = triangles.select(F.explode(F.array("a", "b", "c")).alias("vertex"))
    per_vertex = corners.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
    return vertex_degrees(edges).join(per_vertex, "vertex", "left").select(
        "vertex", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def triangles_per_edge(edges: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """``u, v, triangles`` for every clean edge: how many triangles it is a side of."""
    triangles = list_triangles(edges) if triangles is None else triangles
    sides = triangle_sides(triangles).groupBy("u", "v").agg(F.count(F.lit(1)).alias("triangles"))
    return edges.join(sides, ["u", "v"], "left").select(
        "u", "v", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def clustering_coefficient(edges: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """``vertex, degree, triangles, coefficient`` for vertices with at least two neighbours."""
    pv = triangles_per_vertex(edges, triangles).where(F.col("degree") >= 2)
    pairs = F.col("degree") * (F.col("degree") - 1) / F.lit(2.0)
    return pv.select("vertex", "degree", "triangles", (F.col("triangles") / pairs).alias("coefficient"))


def graph_totals(edges: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """One row: ``edges``, ``vertices`` and ``triangles`` of a clean edge list."""
    triangles = list_triangles(edges) if triangles is None else triangles
    n_edges = edges.select(F.count(F.lit(1))).scalar()
    n_vertices = vertex_degrees(edges).select(F.count(F.lit(1))).scalar()
    n_triangles = triangles.select(F.count(F.lit(1))).scalar()
    spark = edges.sparkSession
    return spark.range(1).select(
        n_edges.alias("edges"), n_vertices.alias("vertices"), n_triangles.alias("triangles")
    )


def triangle_sides(triangles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``u, v`` (plus kept columns): the three sides of each triangle ``a < b < c``."""
    sides = F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("a").alias("u"), F.col("c").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("c").alias("v")),
    )
    return triangles.select(*keep, F.explode(sides).alias("_s")).select(*keep, "_s.u", "_s.v")
