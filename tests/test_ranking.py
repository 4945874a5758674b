"""Positions within groups, including one group that holds most of the rows."""

from __future__ import annotations

import random

from mapfold.operators.ranking import positions_within_groups


def test_positions_match_sorting_in_python(spark):
    rng = random.Random(7)
    rows = [("hot", f"k{i:05d}", rng.random()) for i in range(3000)]
    rows += [(f"g{rng.randrange(50)}", f"k{i:05d}", rng.random()) for i in range(3000, 3600)]
    rows += [(None, "k99999", 0.5)]
    df = spark.createDataFrame(rows, "grp string, key string, w double").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.grp, r.key): r.pos for r in positions_within_groups(df, ["grp"], ["w", "key"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    by_group: dict = {}
    for g, k, w in rows:
        by_group.setdefault(g, []).append((w, k))
    for g, members in by_group.items():
        for i, (_, k) in enumerate(sorted(members)):
            want[(g, k)] = i
    assert got == want
