"""Round trips through text files, delimited files, versioned tables and a database."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from mapfold.plans.netlog import count_text_log_pairs, merge_pair_counts
from mapfold.session import scratch_path
from mapfold.sources import files, versioned


def test_text_lines_keep_carriage_returns(spark):
    lines = ["10.0.0.1 10.0.0.2\r", "a\rb", "", "   ", "10.0.0.3 10.0.0.4 x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    path = scratch_path(spark, "text")
    files.write_text_lines(df, "line", path)
    back = sorted(r.line for r in files.read_text_lines(spark, path).collect())
    assert back == sorted(lines)
    counts = count_text_log_pairs(spark, path, scratch_path(spark, "text-out"))
    assert {(r.src_ip, r.dst_ip, r.n) for r in counts.collect()} == {
        ("10.0.0.1", "10.0.0.2", 1), ("10.0.0.3", "10.0.0.4", 1)
    }


def test_versioned_merge_adds_once(spark):
    table = scratch_path(spark, "pairs")
    old = spark.createDataFrame([("1.1.1.1 2.2.2.2",), ("1.1.1.1 2.2.2.2",), ("bad",)], "line string")
    new = spark.createDataFrame([("1.1.1.1 2.2.2.2",), ("3.3.3.3 1.1.1.1",)], "line string")
    merge_pair_counts(old, table, "b1")
    first = {(r.src_ip, r.dst_ip): r.n for r in merge_pair_counts(new, table, "b2").collect()}
    again = {(r.src_ip, r.dst_ip): r.n for r in merge_pair_counts(new, table, "b2").collect()}
    assert first == again == {("1.1.1.1", "2.2.2.2"): 3, ("3.3.3.3", "1.1.1.1"): 1}
    assert sorted(r.batch_id for r in versioned.applied_batches(spark, table).collect()) == ["b1", "b2"]


def test_write_files_refuses_to_replace(spark):
    path = scratch_path(spark, "files")
    df = spark.range(3)
    files.write_files(df, path)
    with pytest.raises(Exception):
        files.write_files(df, path)
    files.write_files(df.where(F.col("id") > 0), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 2


def test_a_bad_value_fails_the_load_whatever_is_read(spark):
    path = scratch_path(spark, "one-bad-value")
    # Made up: a good header and a word where a number belongs.
    spark.createDataFrame([("id,name\n1,a\nNOTANUMBER,b",)], "value string").coalesce(1).write.text(path)
    for load in (files.read_delimited(spark, path, "id long, name string"), files.read_records(spark, path, "csv", "id long, name string", header="true")):
        for use in (lambda df: df.count(), lambda df: df.select("name").collect()):
            with pytest.raises(Exception, match="MALFORMED|NOTANUMBER"):
                use(load)
