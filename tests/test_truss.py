"""Truss numbers against plain peeling, and colorings that start from stored colors against plain greedy coloring."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pytest

from mapfold.operators.coloring import color_triangles, extend_triangle_colors
from mapfold.operators.graph import clean_edges, list_triangles
from mapfold.operators.truss import edge_trusses


def _graph(seed: int, n: int, m: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    links = {tuple(sorted(rng.sample(range(n), 2))) for _ in range(m)}
    return links | set(combinations(range(100, 105), 2)) | {(0, k) for k in range(1, n)}


def _triangles(edges):
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    return {(*e, w) for e in edges for w in near[e[0]] & near[e[1]] if w > e[1]}


def _peel(edges):
    left, k, truss = set(edges), 2, {}
    while left:
        while True:
            support = dict.fromkeys(left, 0)
            for a, b, c in _triangles(left):
                for side in ((a, b), (a, c), (b, c)):
                    support[side] += 1
            weak = {e for e, n in support.items() if n < k - 1}
            if not weak:
                break
            truss |= dict.fromkeys(weak, k)
            left -= weak
        k += 1
    return truss


@pytest.mark.parametrize("seed", [1])
def test_truss_numbers_equal_plain_peeling(spark, seed):
    edges = _graph(seed, 18, 60)
    raw = [*edges, *((v, u) for u, v in edges), (3, 3), (None, 4)]
    found = edge_trusses(clean_edges(spark.createDataFrame(raw, "u long, v long"))).collect()
    assert len(found) == len(edges) and {(r.u, r.v): r.truss for r in found} == _peel(edges)


def test_a_graph_without_triangles_has_truss_two(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "u long, v long")
    assert sorted(map(tuple, edge_trusses(edges).collect())) == [(1, 2, 2), (2, 3, 2)]
    assert edge_trusses(edges.limit(0)).count() == 0


def _greedy(triangles, colors):
    by_side = {}

    def sides(t):
        return combinations(t, 2)

    for t, color in colors.items():
        for s in sides(t):
            by_side.setdefault(s, set()).add(color)
    colors = dict(colors)
    key = lambda t: "-".join(map(str, t))
    for t in sorted(triangles - set(colors), key=lambda t: (hashlib.md5(key(t).encode()).hexdigest(), key(t))):
        used = set().union(*(by_side.get(s, set()) for s in sides(t)))
        colors[t] = next(c for c in range(len(used) + 1) if c not in used)
        for s in sides(t):
            by_side.setdefault(s, set()).add(colors[t])
    return colors


def test_stored_colors_stay_and_new_triangles_get_colors_that_fit(spark):
    edges = _graph(5, 12, 30)
    old = {e for i, e in enumerate(sorted(edges)) if i % 3}
    frame = lambda some: list_triangles(spark.createDataFrame(sorted(some), "u long, v long"))
    stored = color_triangles(frame(old)).checkpoint()
    first = _greedy(_triangles(old), {})
    assert {(r.a, r.b, r.c): r.color for r in stored.collect()} == first

    found = extend_triangle_colors(frame(edges), stored).checkpoint()
    assert {(r.a, r.b, r.c): (r.color, r.added) for r in found.collect()} == {t: (c, t not in first) for t, c in _greedy(_triangles(edges), first).items()}
    again = extend_triangle_colors(frame(edges), found)
    assert sorted(map(tuple, again.drop("added").collect())) == sorted(map(tuple, found.drop("added").collect()))
    assert again.where("added").count() == 0
    assert extend_triangle_colors(frame(edges), stored.limit(0)).where("added").count() == len(_triangles(edges))
