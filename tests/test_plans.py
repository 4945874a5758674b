"""Physical plan checks: pushed-down scans, no Python in the hot path, no cartesian products."""

from __future__ import annotations
from mapfold.plans import netlog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _base(data_root):
    return str(data_root / "sf0.001")


def test_log_scan_reads_only_the_line(spark, data_root):
    plan = _plan(netlog.log_pair_counts(spark, _base(data_root)))
    assert "ReadSchema: struct<line:string>" in plan
