"""Truss numbers: how tightly triangles hold each edge of a graph.

The truss number of an edge is the largest k for which some set of edges contains it in
which every edge lies on k - 2 triangles made of the set's edges.

Peeling weak edges off one by one would take as many steps as the graph is deep. Instead every
edge starts with its number of triangles and looks again and again at how well its
triangles are held by their other two sides: h triangles only count if those sides
have at least h themselves. The values sink to the truss numbers less 2 and stay there
(Sariyüce, Seshadhri and Pinar, PVLDB 12(1), 2018). Each round looks only at edges next
to one that sank in the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapfold.operators.coloring import materialize, materialize_counted
from mapfold.operators.graph import list_triangles, triangle_sides


def _held(sides: DataFrame) -> DataFrame:
    """``edge, h`` from ``edge, held`` per triangle: the largest h for which h of the edge's triangles are held by h."""
    counts = sides.groupBy("edge", "held").agg(F.count(F.lit(1)).alias("n"))
    # one row for each distinct value of an edge
    so_far = F.sum("n").over(Window.partitionBy("edge").orderBy(F.desc("held")))
    return counts.select("edge", F.least("held", so_far).alias("h")).groupBy("edge").agg(F.max("h").alias("h"))


def edge_trusses(edges: DataFrame) -> DataFrame:
    """``u, v, truss`` for every edge of a clean edge list; edges in no triangle have 2."""
    edges = materialize(edges.select("u", "v").withColumn("edge", F.monotonically_increasing_id()))
    sides = materialize(triangle_sides(list_triangles(edges).withColumn("triangle", F.struct("a", "b", "c")), keep=("triangle",)).join(edges, ["u", "v"]))
    around = sides.groupBy("triangle").agg(F.collect_list("edge").alias("edges"))  # three edges each
    turns = F.array(*[F.struct(F.col("edges")[i].alias("edge"), F.col("edges")[(i + 1) % 3].alias("f"), F.col("edges")[(i + 2) % 3].alias("g")) for i in range(3)])
    links = materialize(around.select(F.explode(turns).alias("t")).select("t.*"))
    values = materialize(links.groupBy("edge").agg(F.count(F.lit(1)).alias("h")))
    rows = links
    while True:
        of_f, of_g = (values.select(F.col("edge").alias(side), F.col("h").alias(f"h{side}")) for side in "fg")
        found = _held(rows.join(of_f, "f").join(of_g, "g").select("edge", F.least("hf", "hg").alias("held")))
        sunk, n = materialize_counted(found.join(values.withColumnRenamed("h", "before"), "edge").where("h < before").select("edge", "h"))
        if not n:
            break
        values = materialize(values.join(sunk.withColumnRenamed("h", "now"), "edge", "left").select("edge", F.coalesce("now", "h").alias("h")))
        near = links.join(sunk, "edge", "left_semi").select(F.explode(F.array("f", "g")).alias("edge")).distinct()
        rows = links.join(near, "edge", "left_semi")
    return edges.join(values, "edge", "left").select("u", "v", (F.coalesce("h", F.lit(0)) + 2).cast("int").alias("truss"))
