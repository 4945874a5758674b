"""Connected components of a graph given as two DataFrames of ids and links.

Links are turned into stars: every id ends up linked to the smallest id of its
component. Each round links all neighbors of an id to the smallest of them, first the larger neighbors and then
the smaller ones, so the number of rounds grows with the logarithm of the longest chain and no
neighborhood is ever gathered in one place (Kiveris et al., SoCC 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapfold.session import checkpoint_root


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once; links of the same ids that disagree on ``flip`` make a ``clash``."""
    return links.groupBy("a", "b").agg(
        F.min("flip").alias("flip"), (F.bool_or("clash") | (F.min("flip") != F.max("flip"))).alias("clash")
    )


def _to_smallest(links: DataFrame) -> DataFrame:
    """``a, least, turn``: the smallest id that each ``a`` is linked to, and the flip of that link."""
    return links.groupBy("a").agg(F.min(F.struct("b", "flip")).alias("m")).select("a", F.col("m.b").alias("least"), F.col("m.flip").alias("turn"))


def star_links(links: DataFrame) -> DataFrame:
    """``a, b, flip, clash``: every linked id ``a`` with the smallest id ``b`` of its component, which has no row itself.

    ``links`` has ``a, b, flip``. ``flip`` is 0 where both ids are alike and 1 where they are opposites;
    the result says the same of ``a`` and ``b``. A component in which that can't hold for all links has a
    ``clash`` in at least one row.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "flip", F.lit(False).alias("clash"))
    links = _distinct(links).checkpoint()
    while True:
        ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            return links
        both = links.union(links.select("b", "a", "flip", "clash"))
        larger = both.where("b > a").join(_to_smallest(both), "a")
        # An id smaller than all its neighbors is itself the one to link them to.
        own = F.col("least") > F.col("a")
        links = _distinct(larger.select(
            F.col("b").alias("a"),
            F.when(own, F.col("a")).otherwise(F.col("least")).alias("b"),
            F.when(own, F.col("flip")).otherwise(F.col("flip").bitwiseXOR(F.col("turn"))).alias("flip"),
            "clash",
        ))
        first = F.col("b") == F.col("least")
        links = _distinct(links.join(_to_smallest(links), "a").select(
            F.when(first, F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b"),
            F.when(first, F.col("flip")).otherwise(F.col("flip").bitwiseXOR(F.col("turn"))).alias("flip"),
            "clash",
        )).checkpoint()


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components of ``labels`` (``id, component``) that ``links`` (``a, b``) join; the smallest id names them."""
    of = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"c{name}"))
    links = links.join(of("a"), "a").join(of("b"), "b")
    stars = star_links(links.select(F.col("ca").alias("a"), F.col("cb").alias("b"), F.lit(0).alias("flip")))
    stars = stars.select(F.col("a").alias("component"), F.col("b").alias("to"))
    return labels.join(stars, "component", "left").select("id", F.coalesce("to", "component").alias("component")).checkpoint()
