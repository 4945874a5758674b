"""A keyed Parquet table that takes merges exactly once.

The table is a folder of versions, ``v=000001``, ``v=000002``, ... Each
version is the whole table after one merge, written by Spark, plus a
``_batches`` sub-table listing every batch merged so far, and is made visible
by a ``_COMMITTED`` marker written last. Readers use the newest committed
version; a version left half-written by a failed job is never read. A batch
that the newest version already lists is skipped, so repeating a merge (for
example after a crash before the caller noticed the commit) changes nothing.

Spark ignores files and folders whose names start with ``_``, so a version
folder reads as a plain Parquet table. Old versions can be removed once no
reader needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all version numbers, committed version numbers), ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return [], []
    seen, committed = [], []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            number = int(name[2:])
            seen.append(number)
            marker = status.getPath().suffix(f"/{_MARKER}")
            if fs.exists(marker):
                committed.append(number)
    return sorted(seen), sorted(committed)


def _version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/v={number:06d}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None for a table never written."""
    _, committed = _versions(spark, root)
    return _version_path(root, committed[-1]) if committed else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as of its newest committed version (None when it has none)."""
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def applied_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """``batch_id`` of every batch merged into the newest committed version."""
    path = current_version(spark, root)
    return spark.read.parquet(f"{path}/_batches") if path else None


def _commit(spark: SparkSession, root: str, table: DataFrame, batches: DataFrame) -> str:
    seen, _ = _versions(spark, root)
    number = (seen[-1] if seen else 0) + 1
    path = _version_path(root, number)
    table.write.mode("errorifexists").parquet(path)
    batches.write.mode("errorifexists").parquet(f"{path}/_batches")
    fs, p = _fs(spark, f"{path}/{_MARKER}")
    fs.create(p, False).close()
    return path


def merge(spark: SparkSession, root: str, batch: DataFrame, batch_id: str,
          combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
    """Merges ``batch`` into the table at ``root`` once; returns False when already merged.

    ``combine(stored, batch)`` gives the table after the merge; for a table
    never written, the batch alone is stored.
    """
    stored = read_current(spark, root)
    ledger = applied_batches(spark, root)
    if ledger is not None and not ledger.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    new_ledger = spark.createDataFrame([(batch_id,)], "batch_id string")
    if stored is None:
        _commit(spark, root, batch, new_ledger)
    else:
        _commit(spark, root, combine(stored, batch), ledger.unionByName(new_ledger))
    return True


def add_counts(keys: Sequence[str], value: str = "n") -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A ``combine`` that adds ``value`` per key: stored keys get the sum, new keys are inserted."""

    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        s = stored.select(*keys, F.col(value).alias("_s"))
        b = batch.select(*keys, F.col(value).alias("_b"))
        cond = None
        for k in keys:
            c = s[k].eqNullSafe(b[k])
            cond = c if cond is None else cond & c
        joined = s.join(b, cond, "full_outer")
        return joined.select(
            *[F.coalesce(s[k], b[k]).alias(k) for k in keys],
            (F.coalesce("_s", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("long").alias(value),
        )

    return combine
