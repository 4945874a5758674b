"""Greedy coloring in md5 order: the hand cases, brute-force comparison and properties."""

from __future__ import annotations

import functools
import hashlib
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapfold.operators import coloring, graph

DIRTY = [(1, 2), (2, 1), (2, 3), (1, 3), (3, 3), (1, None)]
DIAMOND = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]
BOWTIE = [(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5)]
K4 = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]


def _triangles(spark, rows):
    return graph.list_triangles(graph.clean_edges(spark.createDataFrame(rows, "u long, v long")))


def _order(key: str):
    return (hashlib.md5(key.encode()).hexdigest(), key)


def sequential_greedy(items, conflicts):
    """Plain sequential greedy coloring in (md5(key), key) order."""
    color = {}
    for item in sorted(items, key=lambda x: _order(x)):
        used = {color[o] for o in conflicts.get(item, ()) if o in color}
        c = 0
        while c in used:
            c += 1
        color[item] = c
    return color


def brute_triangle_colors(triangles):
    keys = {f"{a}-{b}-{c}": (a, b, c) for a, b, c in triangles}
    conflicts = {}
    for x, y in itertools.combinations(keys, 2):
        if len(set(keys[x]) & set(keys[y])) == 2:
            conflicts.setdefault(x, set()).add(y)
            conflicts.setdefault(y, set()).add(x)
    return {keys[k]: c for k, c in sequential_greedy(keys, conflicts).items()}


def brute_corner_colors(triangles):
    conflicts = {}
    for t in triangles:
        for x, y in itertools.permutations(t, 2):
            conflicts.setdefault(str(x), set()).add(str(y))
    return {int(k): c for k, c in sequential_greedy(list(conflicts), conflicts).items()}


def test_hand_cases_triangles(spark):
    cases = {
        "dirty": (DIRTY, {(1, 2, 3): 0}),
        "diamond": (DIAMOND, {(1, 2, 3): 1, (2, 3, 4): 0}),
        "bowtie": (BOWTIE, {(1, 2, 3): 0, (3, 4, 5): 0}),
        "k4": (K4, {(1, 2, 3): 1, (1, 2, 4): 3, (1, 3, 4): 2, (2, 3, 4): 0}),
    }
    for name, (rows, want) in cases.items():
        got = {(r.a, r.b, r.c): r.color for r in coloring.color_triangles(_triangles(spark, rows)).collect()}
        assert got == want, name


def test_hand_cases_corners(spark):
    cases = {
        "dirty": (DIRTY, [0, 1, 2]),
        "diamond": (DIAMOND, [0, 1, 2, 0]),
        "bowtie": (BOWTIE, [0, 1, 2, 0, 1]),
        "k4": (K4, [1, 2, 3, 0]),
    }
    for name, (rows, want) in cases.items():
        got = sorted((r.id, r.color) for r in coloring.color_corners(_triangles(spark, rows)).collect())
        assert [c for _, c in got] == want, name


def test_no_triangles(spark):
    empty = _triangles(spark, [(1, 2), (2, 3)])
    assert coloring.color_triangles(empty).count() == 0
    assert coloring.color_corners(empty).count() == 0


triangle_lists = st.lists(
    st.lists(st.integers(1, 9), min_size=3, max_size=3, unique=True).map(lambda t: tuple(sorted(t))),
    min_size=1, max_size=25, unique=True,
)


@settings(max_examples=4, deadline=None)
@given(triangle_lists)
def test_colorings_equal_sequential_greedy(spark, triangles):
    df = spark.createDataFrame(triangles, "a long, b long, c long")
    got = {(r.a, r.b, r.c): r.color for r in coloring.color_triangles(df).collect()}
    assert got == brute_triangle_colors(triangles)
    corners = {r.id: r.color for r in coloring.color_corners(df).collect()}
    assert corners == brute_corner_colors(triangles)
    assert coloring.corner_coloring_faults(df, coloring.color_corners(df)).count() == 0


def test_many_triangles_on_one_side(spark):
    # A side shared by 12 triangles: they form a clique and need 12 colors and 12 rounds.
    triangles = [(1, 2, 100 + i) for i in range(12)]
    df = spark.createDataFrame(triangles, "a long, b long, c long")
    got = {(r.a, r.b, r.c): r.color for r in coloring.color_triangles(df).collect()}
    assert got == brute_triangle_colors(triangles)
    assert sorted(got.values()) == list(range(12))


def test_round_limit_raises(spark):
    triangles = [(1, 2, 100 + i) for i in range(6)]
    df = spark.createDataFrame(triangles, "a long, b long, c long")
    with pytest.raises(coloring.ColoringIncomplete):
        coloring.color_triangles(df, max_rounds=2).collect()


def test_uncleaned_triangles_are_colored_once_each(spark):
    rows = [(1, 2, 3), (1, 2, 3), (4, 3, 2), (3, 1, 2), (5, 5, 1), (None, 1, 2)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    colors = {(r.a, r.b, r.c): r.color for r in coloring.color_triangles(df).collect()}
    assert set(colors) == {(1, 2, 3), (2, 3, 4)} and len(set(colors.values())) == 2
    corners = {r.id: r.color for r in coloring.color_corners(df).collect()}
    assert set(corners) == {1, 2, 3, 4} and all(len({corners[v] for v in t}) == 3 for t in colors)


def test_colors_stay_right_when_colored_items_are_dropped_between_rounds(spark, monkeypatch):
    read = []
    monkeypatch.setattr(coloring, "FEW_ITEMS", 10)
    monkeypatch.setattr(coloring, "reduce", lambda union, parts: read.append(len(parts)) or functools.reduce(union, parts))
    faces = [(i, i + 1, i + 2) for i in range(60)] + [(5, 6, i) for i in range(100, 110)]
    got = coloring.color_triangles(spark.createDataFrame(faces, "a long, b long, c long"))
    assert {(r.a, r.b, r.c): r.color for r in got.collect()} == brute_triangle_colors(faces)
    assert len(read) > 1
