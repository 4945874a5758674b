"""Counting of source/destination address pairs.

Every operator is a declarative DataFrame plan: a filter and projection that
Spark pushes toward the scan, then hash aggregations whose partial
(map-side) step collapses repeated pairs before the shuffle. A hot source or
server therefore costs one partial row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from mapfold.functions.addresses import WHITESPACE, leading_pair, leading_pair_text
from mapfold.functions.calendar import utc_day


def extract_ip_pairs(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted line: the kept columns plus ``src_ip`` and ``dst_ip``."""
    found = lines.select(*keep, F.explode(leading_pair_text(line)).alias("_pair"))
    pair = F.split("_pair", f"{WHITESPACE}+")
    return found.select(*keep, pair[0].alias("src_ip"), pair[1].alias("dst_ip"))


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The rows whose line fails the address rule, unchanged and with all their columns."""
    src, _ = leading_pair(line)
    return lines.where(src.isNull())


def split_log_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted pairs, rejected rows); every input row lands in exactly one."""
    return extract_ip_pairs(lines, line, keep), rejected_lines(lines, line)


def missing_numbers(lines: DataFrame, source: str = "collector", number: str = "seq", block: int = 1 << 20) -> DataFrame:
    """``source, first_seq, last_seq, lines``: the runs of numbers between a source's smallest and largest that never arrived.

    Neighbors are compared within blocks of numbers, so that a source with
    most of the lines is shared among many tasks; the gaps between the blocks
    come from the ends of each block.
    """
    rows = lines.select(source, F.col(number).alias("_at"), F.floor(F.col(number) / block).alias("_block"))
    inside = rows.select(source, "_at", F.lead("_at").over(Window.partitionBy(source, "_block").orderBy("_at")).alias("_next"))
    ends = rows.groupBy(source, "_block").agg(F.min("_at").alias("_low"), F.max("_at").alias("_at"))
    between = ends.select(source, "_at", F.lead("_low").over(Window.partitionBy(source).orderBy("_block")).alias("_next"))
    gaps = inside.union(between).where(F.col("_next") - F.col("_at") > 1)
    return gaps.select(
        source,
        (F.col("_at") + 1).alias("first_seq"),
        (F.col("_next") - 1).alias("last_seq"),
        (F.col("_next") - F.col("_at") - 1).alias("lines"),
    )


def compare_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """``src_ip, dst_ip, left_n, right_n, difference`` of two tables of pair counts; a pair missing on one side counts 0 there."""
    n = lambda side: F.coalesce(f"{side}_n", F.lit(0)).cast("long")
    both = left.withColumnRenamed("n", "left_n").join(right.withColumnRenamed("n", "right_n"), ["src_ip", "dst_ip"], "full")
    return both.select("src_ip", "dst_ip", n("left").alias("left_n"), n("right").alias("right_n"), (n("left") - n("right")).alias("difference"))


def count_pairs(pairs: DataFrame, src: str = "src_ip", dst: str = "dst_ip") -> DataFrame:
    """``src_ip, dst_ip, n``: rows per directed pair; rows with a NULL address are left out."""
    return (
        pairs.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src_ip"), F.col(dst).alias("dst_ip"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_pairs_undirected(pairs: DataFrame, src: str = "src_ip", dst: str = "dst_ip") -> DataFrame:
    """``src_ip, dst_ip, n`` with A-B and B-A merged; the lesser text (code-point order) is ``src_ip``."""
    a, b = F.col(src), F.col(dst)
    return (
        pairs.where(a.isNotNull() & b.isNotNull())
        .groupBy(F.least(a, b).alias("src_ip"), F.greatest(a, b).alias("dst_ip"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pair_totals(pairs: DataFrame, src: str = "src_ip", dst: str = "dst_ip") -> DataFrame:
    """One row: ``flows``, ``directed_pairs`` and ``undirected_pairs``.

    The directed counts are folded into their unordered pair, so each level is
    an ordinary aggregation rather than two distinct-count expansions.
    """
    directed = count_pairs(pairs, src, dst)
    unordered = directed.groupBy(
        F.least("src_ip", "dst_ip").alias("a"), F.greatest("src_ip", "dst_ip").alias("b")
    ).agg(F.sum("n").alias("flows"), F.count(F.lit(1)).alias("directed"))
    return unordered.agg(
        F.coalesce(F.sum("flows"), F.lit(0)).cast("long").alias("flows"),
        F.coalesce(F.sum("directed"), F.lit(0)).cast("long").alias("directed_pairs"),
        F.count(F.lit(1)).alias("undirected_pairs"),
    )


def top_pairs(counts: DataFrame, ranks: int = 100) -> DataFrame:
    """Pairs whose rank is at most ``ranks``; rank is 1 + the number of pairs with a larger ``n``.

    Ranks depend only on ``n``, so they are computed on the histogram of
    counts (one row per distinct ``n``), of which only the ``ranks`` largest can
    matter. That small table is ranked and broadcast back; the pair table itself
    is never sorted or gathered into one task.
    """
    histogram = counts.groupBy("n").agg(F.count(F.lit(1)).alias("pairs"))
    head = histogram.orderBy(F.col("n").desc()).limit(ranks)
    ordered = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = head.select(
        "n", (F.lit(1) + F.coalesce(F.sum("pairs").over(ordered), F.lit(0))).cast("int").alias("rank")
    ).where(F.col("rank") <= ranks)
    return counts.join(F.broadcast(ranked), "n").select("src_ip", "dst_ip", "n", "rank")


def peers_per_source(counts: DataFrame) -> DataFrame:
    """``src_ip, peers, lines`` from directed pair counts."""
    return counts.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("peers"), F.sum("n").cast("long").alias("lines")
    )


def sources_per_destination(counts: DataFrame) -> DataFrame:
    """``dst_ip, sources, lines`` from directed pair counts."""
    return counts.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("n").cast("long").alias("lines")
    )


def count_pairs_by_day(pairs: DataFrame, ts: str = "received_at") -> DataFrame:
    """``day, src_ip, dst_ip, n`` where ``day`` is the UTC date of ``ts``."""
    return (
        pairs.groupBy(utc_day(ts).alias("day"), "src_ip", "dst_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def wide_sources(day_counts: DataFrame, share: float = 0.05) -> DataFrame:
    """``day, src_ip, peers, lines, share`` for sources that reach at least ``share`` of a day's destinations.

    ``day_counts`` is ``day, src_ip, dst_ip, n`` (one row per pair and day).
    ``share`` in the output is the source's distinct destinations over the
    day's distinct destinations. The per-day totals table has one row per day.
    """
    per_source = day_counts.groupBy("day", "src_ip").agg(
        F.count(F.lit(1)).alias("peers"), F.sum("n").cast("long").alias("lines")
    )
    per_day = (
        day_counts.select("day", "dst_ip").distinct()
        .groupBy("day").agg(F.count(F.lit(1)).alias("destinations"))
    )
    ratio = F.col("peers") / F.col("destinations")
    return (
        per_source.join(per_day, "day")
        .where(ratio >= F.lit(share))
        .select("day", "src_ip", "peers", "lines", ratio.alias("share"))
    )


def validation_summary(lines: DataFrame, line: str = "line", by: str = "collector") -> DataFrame:
    """Per ``by`` value: ``lines``, ``accepted`` and ``rejected`` (accepted + rejected = lines)."""
    src, _ = leading_pair(line)
    ok = src.isNotNull().cast("long")
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(ok).cast("long").alias("accepted"),
        F.sum(F.lit(1) - ok).cast("long").alias("rejected"),
    )


def approx_distinct_pairs(pairs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row, ``pairs_estimate``: an HLL estimate of the distinct directed pairs.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%; the
    sketch is built per task and merged, so no exact distinct set exists anywhere.
    """
    key = F.concat_ws(" ", "src_ip", "dst_ip")
    sketch = pairs.agg(F.hll_sketch_agg(key, lg_config_k).alias("s"))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("long").alias("pairs_estimate"))


def approx_peers_per_source(pairs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """``src_ip, peers_estimate``: an HLL estimate of distinct destinations per source."""
    return pairs.groupBy("src_ip").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dst_ip", lg_config_k)).cast("long").alias("peers_estimate")
    )


def heavy_pairs(pairs: DataFrame, share: float = 0.001) -> DataFrame:
    """``src_ip, dst_ip, n_estimate`` for every pair holding at least ``share`` of the rows.

    The counts come from the partially aggregated pair table, so they are
    exact; the threshold is a scalar subquery on the total.
    """
    total = pairs.select(F.count(F.lit(1)).alias("N")).scalar()
    counts = count_pairs(pairs)
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "src_ip", "dst_ip", F.col("n").alias("n_estimate")
    )


def host_links(pairs: DataFrame) -> DataFrame:
    """Undirected links ``u < v`` between distinct addresses (self links dropped)."""
    a, b = F.col("src_ip"), F.col("dst_ip")
    return (
        pairs.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )
