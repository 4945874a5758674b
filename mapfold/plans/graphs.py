"""Jobs over raw link observations (``graph_edges``: u, v, recorded_at).

Every job first cleans the observations into an undirected edge list (NULL
ends and self-loops dropped, repeated and reversed links merged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfold.operators import coloring, graph, truss
from mapfold.session import scratch_path
from mapfold.sources import files

EDGES = "graph_edges"


class CornerColoringInvalid(RuntimeError):
    """Raised when a corner coloring leaves a triangle without three different colors."""


def clean_edges(spark: SparkSession, base: str) -> DataFrame:
    """Clean undirected edges ``u < v``, each once."""
    return graph.clean_edges(files.read_table(spark, base, EDGES))


def list_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Every triangle of the cleaned graph once, ``a < b < c``."""
    return graph.list_triangles(clean_edges(spark, base))


def triangle_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row: edges, vertices and triangles of the cleaned graph."""
    edges = clean_edges(spark, base)
    return graph.graph_totals(edges, graph.list_triangles(edges))


def approx_triangle_total(spark: SparkSession, base: str) -> DataFrame:
    """One row, ``triangles_estimate``: the triangle count, found by counting closed paths.

    All edges are used (``fraction = 1``), so the count is exact; no triangle
    is materialized as a row of corners. ``graph.estimate_triangles`` with a
    smaller fraction trades accuracy for work on very large graphs.
    """
    return graph.estimate_triangles(clean_edges(spark, base), fraction=1.0)


def triangles_per_vertex(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex: neighbours and the triangles it is a corner of."""
    return graph.triangles_per_vertex(clean_edges(spark, base))


def triangles_per_edge(spark: SparkSession, base: str) -> DataFrame:
    """Per clean edge: the triangles it is a side of."""
    return graph.triangles_per_edge(clean_edges(spark, base))


def clustering_coefficient(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex with two or more neighbours: the share of linked neighbour pairs."""
    return graph.clustering_coefficient(clean_edges(spark, base))


def triangle_colors(spark: SparkSession, base: str) -> DataFrame:
    """Each triangle with its side-conflict color."""
    return coloring.color_triangles(list_triangles(spark, base))


def triangle_color_summary(spark: SparkSession, base: str) -> DataFrame:
    """Triangles per color under the side-conflict coloring."""
    return triangle_colors(spark, base).groupBy("color").agg(F.count(F.lit(1)).alias("triangles"))


def color_edge_triangles(edges: DataFrame, output_dir: str) -> DataFrame:
    """Cleans raw links, lists the triangles, colors them and writes them to ``output_dir``.

    Fails rather than writing a partial coloring.
    """
    triangles = graph.list_triangles(graph.clean_edges(edges))
    colored = coloring.color_triangles(triangles)
    files.write_files(colored, output_dir)
    return edges.sparkSession.read.parquet(output_dir)


def update_triangle_colors(edges: DataFrame, stored_dir: str, output_dir: str) -> DataFrame:
    """Extends the coloring stored in ``stored_dir`` to all triangles of the raw links ``edges``.

    Stored triangles keep their colors; ``added`` marks the new ones. The whole coloring is
    written to ``output_dir``, from where the next update can start. Fails rather than writing a
    partial coloring; an update without new triangles changes nothing.
    """
    spark = edges.sparkSession
    triangles = graph.list_triangles(graph.clean_edges(edges))
    files.write_files(coloring.extend_triangle_colors(triangles, spark.read.parquet(stored_dir)), output_dir)
    return spark.read.parquet(output_dir)


def edge_truss_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Per clean edge its truss number, to find groups of vertices held together by many triangles."""
    return truss.edge_trusses(clean_edges(spark, base))


def triangle_coloring_job(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Raw link observations in, colored triangles written to a folder."""
    out = output_dir or scratch_path(spark, "triangle-colors")
    return color_edge_triangles(files.read_table(spark, base, EDGES), out)


def color_and_check_corners(triangles: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Colors triangle corners, checks every triangle has three colors, then writes the colors.

    Raises ``CornerColoringInvalid`` (and writes nothing) when the check fails.
    """
    spark = triangles.sparkSession
    colors = coloring.color_corners(triangles)
    faults = coloring.corner_coloring_faults(triangles, colors)
    if not faults.isEmpty():
        raise CornerColoringInvalid("a triangle's corners do not carry three different colors")
    if output_dir is None:
        return colors
    files.write_files(colors, output_dir)
    return spark.read.parquet(output_dir)


def corner_coloring_job(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Corners of the graph's triangles colored, checked and written to a folder."""
    out = output_dir or scratch_path(spark, "corner-colors")
    return color_and_check_corners(list_triangles(spark, base), out)
