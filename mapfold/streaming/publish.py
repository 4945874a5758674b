"""Exactly-once publishing of streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys
whose value changed. ``publish_changes`` writes those rows to a folder named
after the micro-batch (``epoch=<id>``). A micro-batch that Spark replays after
a failure has the same id and the same rows (its offsets and input state are
in the checkpoint), so the replay overwrites its own folder and nothing is
counted twice. ``read_latest`` gives the current table: for every key, the
row of its latest micro-batch. ``compact`` folds the micro-batches so far into a
snapshot, so reads stay bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's changed rows under ``path``."""
    root = path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id:012d}")

    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _epochs(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every micro-batch that is written in full; Spark's last file in it is ``_SUCCESS``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    folders = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith("epoch=")]
    return {int(f.getName().removeprefix("epoch=")): f.toString() for f in folders if fs.exists(f.suffix("/_SUCCESS"))}


def _snapshot(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """(folder, last epoch folded in) of the newest committed snapshot, if any."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_snapshots")
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(st.getPath().suffix("/_COMMITTED")):
            upto = int(name[len("upto="):])
            if best is None or upto > best[1]:
                best = (st.getPath().toString(), upto)
    return best


def _fold(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
          upto: int | None = None) -> DataFrame | None:
    """Latest row per key from the newest snapshot plus the micro-batches after it (up to ``upto``)."""
    values = [f.name for f in schema.fields if f.name not in keys]
    parts = []
    snap = _snapshot(spark, path)
    if snap is not None:
        parts.append(spark.read.schema(schema).parquet(snap[0]).withColumn("epoch", F.lit(snap[1]).cast("long")))
    after = -1 if snap is None else snap[1]
    folders = [f for epoch, f in sorted(_epochs(spark, path).items()) if epoch > after and (upto is None or epoch <= upto)]
    if folders:
        changes = spark.read.schema(schema).option("basePath", path).parquet(*folders)
        parts.append(changes.select(*schema.fieldNames(), F.col("epoch").cast("long").alias("epoch")))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The published table: per key, the values from the latest micro-batch that changed it.

    ``schema`` is the schema of the published rows (keys and values), used
    when nothing has been published yet. Reading starts from the newest
    snapshot written by ``compact`` and adds only the micro-batches after it.
    """
    folded = _fold(spark, path, keys, schema)
    return spark.createDataFrame([], schema) if folded is None else folded


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of every micro-batch that is written in full, for results that are published once and never change."""
    folders = [f for _, f in sorted(_epochs(spark, path).items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> int | None:
    """Folds the published micro-batches into a snapshot that later reads start from.

    Safe while the stream keeps publishing: the snapshot covers the
    micro-batches up to the newest one that is complete when it starts. Returns that
    micro-batch id (None when nothing is published). Nothing is deleted.
    """
    epochs = _epochs(spark, path)
    if not epochs:
        return None
    upto = max(epochs)
    snap = _snapshot(spark, path)
    if snap is not None and snap[1] >= upto:
        return snap[1]
    target = f"{path.rstrip('/')}/_snapshots/upto={upto:012d}"
    _fold(spark, path, keys, schema, upto).write.mode("errorifexists").parquet(target)
    fs, p = _fs(spark, f"{target}/_COMMITTED")
    fs.create(p, False).close()
    return upto
