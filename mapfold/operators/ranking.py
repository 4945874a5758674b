"""Exact positions within groups without gathering a group into one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside one task,
so a group holding a third of all rows would be sorted by one task. Here the
rows are sorted globally by (group, order) with range partitioning, which
splits even a single hot group across many tasks. Each row's global index is
its partition's offset (from a table with one row per partition, a size bound
of the partition count) plus its place inside the partition; its position in
the group is that index minus the smallest index of the group. The sorted rows
are checkpointed (to ``spark.checkpoint.dir``) so that every later step sees the
same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from mapfold.session import checkpoint_root


def positions_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                            out: str = "pos") -> DataFrame:
    """``df`` plus ``out``: the 0-based position of each row in its group under ``order``.

    ``(group, order)`` must be unique per row, so the positions are exact and
    do not depend on how the work is split.
    """
    keys = [*group, *order]
    sorted_rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Inside a partition, monotonically_increasing_id counts up from partition_id << 33. The
    # range bounds come from a sample, so the sorted rows are checkpointed once: the partition
    # sizes and the row indices must come from the same split.
    checkpoint_root(df.sparkSession)
    local = sorted_rows.withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    indexed = local.join(F.broadcast(offsets), "_part").withColumn("_index", F.col("_offset") + F.col("_local"))
    starts = indexed.groupBy(*group).agg(F.min("_index").alias("_start"))
    starts = starts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_start")
    # NULL is a group of its own, so the group columns are matched null-safely.
    same = None
    for i, g in enumerate(group):
        c = indexed[g].eqNullSafe(starts[f"_g{i}"])
        same = c if same is None else same & c
    return (
        indexed.join(starts, same)
        .withColumn(out, F.col("_index") - F.col("_start"))
        .drop("_part", "_mono", "_local", "_offset", "_index", "_start", *[f"_g{i}" for i in range(len(group))])
    )
