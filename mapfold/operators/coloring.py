"""Greedy coloring in a fixed priority order, run as rounds of Spark joins.

Items conflict when they share a *group*: triangles conflict through a shared
side (the side is the group), corners through a shared triangle. Items are
ordered by ``(md5(key), key)`` and each takes the smallest color 0, 1, 2, ...
not held by an earlier conflicting item. The result equals sequential greedy
coloring in that order, so it is unique, and it uses at most Δ + 1 colors.

The rounds follow Jones and Plassmann (SIAM J. Sci. Comput. 14(3), 1993): an
item is colored as soon as every earlier conflicting item is. Conflicts are
never listed as item pairs, which would be quadratic in the size of a group (a
side shared by k triangles). Instead each membership knows its position in the
group's priority order, and a group records how many of its members are
colored and which colors they hold. An item is ready exactly when, in each of
its groups, the colored count equals its own position; only the next member in
line of a group that changed can become ready, so each round touches only the
groups and items around the previous round's newly colored items.

The newly colored items of each round are checkpointed to the session's
checkpoint folder (``spark.checkpoint.dir``, shared storage on a cluster); the
group state is cached and checkpointed every few rounds. That cuts the
lineage, so the work of a lost executor is recovered from shared storage by
replaying at most a few rounds. Every round colors at least one item. If items stay
without a color, or more than ``max_rounds`` rounds are needed, the coloring
raises instead of returning a part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mapfold.operators.graph import triangle_sides
from mapfold.operators.mesh import corner_color_classes, distinct_triangles
from mapfold.operators.ranking import positions_within_groups
from mapfold.session import checkpoint_root


#: Memberships of colored items are dropped between rounds while more items than this are left.
FEW_ITEMS = 100_000


class ColoringIncomplete(RuntimeError):
    """Raised when the rounds stop before every item has a color."""


def smallest_free_color(used: Column) -> Column:
    """The smallest color 0, 1, 2, ... that is not in the array ``used``."""
    distinct = F.array_distinct(used)
    return F.array_min(F.array_except(F.sequence(F.lit(0), F.size(distinct)), distinct)).cast("int")


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the session's checkpoint folder and cuts its lineage there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, also returning the row count, observed while the checkpoint is written."""
    checkpoint_root(df.sparkSession)
    seen = Observation()
    out = df.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return out, int(seen.get["rows"] or 0)


def greedy_coloring(
    items: DataFrame,
    members: DataFrame,
    max_rounds: int | None = None,
    partitions: int | None = None,
    checkpoint_every: int = 4,
    held: DataFrame | None = None,
) -> DataFrame:
    """``item, color`` for every row of ``items``.

    ``items`` has ``item`` (any type, unique) and ``key`` (string, for the
    order). ``members`` has ``item`` and ``group``, one row per membership:
    two items conflict when they share a group. Items without a group get
    color 0. ``held`` (``group``, ``colors``) are colors that earlier items hold in
    a group for good; the items of ``items`` all come after those.

    The static membership table is checkpointed once and cached twice,
    hash-partitioned by item and by (group, position), so the per-round joins
    shuffle only the small per-round tables. All per-item and per-group aggregates are counts and
    sets of colors, which Spark combines partially before the shuffle. Whenever half of its items
    have a color, the table is cut down to the others, so all rounds together read it a few times only.
    """
    spark = items.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = items.select("item", F.md5(F.col("key")).alias("h"), "key")
    positioned = positions_within_groups(
        members.select("item", "group").join(ranked, "item"), ["group"], ["h", "key"]
    ).select("item", "group", "pos")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    stored = materialize(positioned.join(sizes, "group"))
    # Cached with their hash partitioning, so the per-round joins shuffle only the small
    # per-round side; the checkpoint below them bounds any recomputation.
    by_item = stored.repartition(n, "item").cache()
    by_slot = stored.repartition(n, "group", "pos").cache()
    no_colors = F.array().cast("array<int>")
    waiting = by_item.where(F.col("pos") > 0).select("item").distinct()
    first = items.select("item").join(waiting, "item", "left_anti")
    if held is None:
        first = first.select("item", F.lit(0).alias("color"))
    else:
        held = materialize(held.join(sizes, "group", "left_semi").select("group", F.lit(0).alias("colored"), "colors"))
        around = by_item.select("item", "group").join(held, "group").select("item", F.explode("colors").alias("color"))
        used = around.groupBy("item").agg(F.collect_set("color").alias("used"))
        first = first.join(used, "item", "left").select("item", smallest_free_color(F.coalesce("used", no_colors)).alias("color"))
    frontier, size = materialize_counted(first)
    done = [frontier]
    colored_items = size
    total = items.count()
    dropped, kept_from = 0, 0
    groups = held
    rounds = 0
    while size > 0:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise ColoringIncomplete(f"coloring needs more than {max_rounds} rounds")
        # The groups of the newly colored items: one more colored member each, and its color.
        touched = (
            frontier.join(by_item, "item")
            .groupBy("group")
            .agg(F.count(F.lit(1)).alias("added"), F.collect_set("color").alias("new_colors"), F.first("size").alias("size"))
        )
        if groups is None:
            updated = touched.select(
                "group", F.col("added").alias("colored"), F.col("new_colors").alias("colors"),
                F.lit(True).alias("changed"), "size",
            )
        else:
            updated = groups.drop("changed", "size").join(touched, "group", "full_outer").select(
                "group",
                (F.coalesce("colored", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("colored"),
                F.array_union(F.coalesce("colors", no_colors), F.coalesce("new_colors", no_colors)).alias("colors"),
                F.col("added").isNotNull().alias("changed"),
                "size",
            )
        # A group whose members all have a color is not looked at again.
        updated = updated.where(F.col("size").isNull() | (F.col("colored") < F.col("size")))
        # The group state is cached every round and checkpointed every few rounds: the
        # checkpoint bounds the lineage a lost executor replays, the cache saves a job per round.
        previous = groups
        if rounds % checkpoint_every == 0:
            groups = materialize(updated)
        else:
            groups = updated.persist()
        state = groups.select("group", "colored", "colors")
        # The next member in line of each changed group is the only item that may now be ready.
        changed = groups.where("changed").select("group", F.col("colored").alias("pos"))
        candidates = by_slot.join(changed, ["group", "pos"], "left_semi").select("item")
        rows = by_item.join(candidates, "item", "left_semi").join(state, "group", "left")
        # One pass per item: ready when every group's colored count equals the item's
        # position in it; the colors its groups hold are the colors it must avoid.
        outcome = (
            rows.select(
                "item",
                (F.col("pos") == F.coalesce("colored", F.lit(0))).alias("in_turn"),
                F.explode_outer("colors").alias("color"),
            )
            .groupBy("item")
            .agg(F.bool_and("in_turn").alias("ready"), F.collect_set("color").alias("used"))
        )
        colored = outcome.where("ready").select("item", smallest_free_color(F.col("used")).alias("color"))
        frontier, size = materialize_counted(colored)
        done.append(frontier)
        colored_items += size
        if previous is not None and previous.is_cached:
            previous.unpersist()
        # The newest items are still to be told to their groups.
        past = colored_items - size
        if total - dropped > FEW_ITEMS and 2 * (past - dropped) >= total - dropped:
            colored = reduce(DataFrame.unionByName, done[kept_from:-1]).select("item")
            whole = by_item, by_slot
            by_item = by_item.join(colored, "item", "left_anti").repartition(n, "item").cache()
            by_slot = by_item.repartition(n, "group", "pos").cache()
            by_slot.count()
            for table in whole:
                table.unpersist()
            dropped, kept_from = past, len(done) - 1
    by_item.unpersist()
    by_slot.unpersist()
    if groups is not None and groups.is_cached:
        groups.unpersist()
    if colored_items != total:
        raise ColoringIncomplete(f"{total - colored_items} of {total} items have no color; is an item or membership listed twice?")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def triangle_key(a: Column, b: Column, c: Column) -> Column:
    """The coloring key of a triangle, ``'a-b-c'`` with the ids in decimal."""
    return F.concat_ws("-", a.cast("string"), b.cast("string"), c.cast("string"))


def color_triangles(triangles: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``a, b, c, color``: triangles sharing a side never share a color.

    Triangles may come in any orientation; repeated and broken ones are dropped.
    """
    # The triangles feed the items, the memberships and the final join: compute them once.
    tri = materialize(
        distinct_triangles(triangles).withColumn("key", triangle_key(F.col("a"), F.col("b"), F.col("c")))
    )
    items = tri.select(F.col("key").alias("item"), "key")
    sides = triangle_sides(tri, keep=("key",)).select(
        F.col("key").alias("item"), F.struct("u", "v").alias("group")
    )
    colors = greedy_coloring(items, sides, max_rounds=max_rounds)
    return tri.join(colors, tri["key"] == colors["item"]).select("a", "b", "c", "color")


def extend_triangle_colors(triangles: DataFrame, stored: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``a, b, c, color, added``: the colors of ``stored`` (``a, b, c, color``) as they are, and colors for all other triangles.

    Triangles that are not stored come after all stored ones, in the usual order. So without new
    triangles nothing changes. Every stored triangle stays, also one that ``triangles`` no longer has.
    """
    stored = materialize(stored.select("a", "b", "c", "color"))
    new = distinct_triangles(triangles).join(stored, ["a", "b", "c"], "left_anti")
    new = materialize(new.withColumn("key", triangle_key(F.col("a"), F.col("b"), F.col("c"))))
    sides = triangle_sides(new, keep=("key",)).select(F.col("key").alias("item"), F.struct("u", "v").alias("group"))
    held = triangle_sides(stored, keep=("color",)).groupBy(F.struct("u", "v").alias("group")).agg(F.collect_set("color").alias("colors"))
    colors = greedy_coloring(new.select(F.col("key").alias("item"), "key"), sides, max_rounds=max_rounds, held=held)
    added = new.join(colors, new["key"] == colors["item"]).select("a", "b", "c", "color", F.lit(True).alias("added"))
    return stored.withColumn("added", F.lit(False)).unionByName(added)


def color_corners(triangles: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, color``: the corners of every triangle get three different colors; see ``color_triangles`` for the input."""
    tri = materialize(distinct_triangles(triangles)).withColumn("tri", F.struct("a", "b", "c"))
    members = tri.select(F.explode(F.array("a", "b", "c")).alias("item"), F.col("tri").alias("group"))
    items = members.select("item").distinct().select("item", F.col("item").cast("string").alias("key"))
    colors = greedy_coloring(items, members, max_rounds=max_rounds)
    return colors.select(F.col("item").alias("id"), F.col("color").cast("int").alias("color"))


def corner_coloring_faults(triangles: DataFrame, colors: DataFrame) -> DataFrame:
    """Triangles whose corners do not carry three different colors (empty when valid)."""
    classes = corner_color_classes(triangles, colors, id_col="id")
    return classes.where(F.col("n_colors").isNull() | (F.col("n_colors") != 3))
