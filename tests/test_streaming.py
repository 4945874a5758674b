"""Streaming jobs on small made-up logs and readings, stopped and restarted in between."""

from __future__ import annotations

import datetime as dt
import os

from mapfold.session import scratch_path

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _deliver(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_a_half_written_micro_batch_is_not_read(spark):
    from mapfold.streaming.publish import compact, publish_changes, read_latest

    path = scratch_path(spark, "published")
    schema = spark.createDataFrame([], "k string, n long").schema
    batch = lambda n: spark.createDataFrame([("a", n)], schema)

    def write_half(n, epoch):
        folder = f"{path}/epoch={epoch:012d}"
        batch(n).write.parquet(folder)
        os.remove(f"{folder.removeprefix('file:')}/_SUCCESS")

    write_half(1, 0)
    assert read_latest(spark, path, ["k"], schema).count() == 0 and compact(spark, path, ["k"], schema) is None
    publish_changes(path)(batch(1), 0)
    write_half(5, 1)
    assert compact(spark, path, ["k"], schema) == 0
    publish_changes(path)(batch(5), 1)
    assert [r.n for r in read_latest(spark, path, ["k"], schema).collect()] == [5]


def test_pairs_that_stream_and_batch_count_differently_are_listed(spark):
    from mapfold.plans.netlog import differing_pairs, reconcile_stream

    lines = spark.createDataFrame([("1.1.1.1 2.2.2.2",), ("1.1.1.1 2.2.2.2",), ("3.3.3.3 4.4.4.4",)], "line string")
    published = spark.createDataFrame([("1.1.1.1", "2.2.2.2", 1), ("5.5.5.5", "4.4.4.4", 1), ("3.3.3.3", "4.4.4.4", 1)], "src_ip string, dst_ip string, n long")
    assert {r.src_ip for r in differing_pairs(reconcile_stream(lines, published)).collect()} == {"1.1.1.1", "5.5.5.5"}
