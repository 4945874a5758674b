"""Edge cleaning, triangle listing and per-vertex / per-edge counts on small graphs."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from mapfold.operators import graph

PATH = [(1, 2), (2, 3)]
DIRTY = [(1, 2), (2, 1), (2, 3), (1, 3), (3, 3), (1, None)]
DIAMOND = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]
BOWTIE = [(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5)]
K4 = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]


def _edges(spark, rows):
    return spark.createDataFrame(rows, "u long, v long")


def brute_triangles(rows):
    adj = {}
    for u, v in rows:
        if u is None or v is None or u == v:
            continue
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return {
        (a, b, c)
        for a, b, c in itertools.combinations(sorted(adj), 3)
        if b in adj[a] and c in adj[a] and c in adj[b]
    }


def test_small_graphs(spark):
    cases = {
        "path": (PATH, set()),
        "dirty": (DIRTY, {(1, 2, 3)}),
        "diamond": (DIAMOND, {(1, 2, 3), (2, 3, 4)}),
        "bowtie": (BOWTIE, {(1, 2, 3), (3, 4, 5)}),
        "k4": (K4, {(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)}),
    }
    for name, (rows, want) in cases.items():
        clean = graph.clean_edges(_edges(spark, rows))
        got = {tuple(r) for r in graph.list_triangles(clean).collect()}
        assert got == want, name
        assert graph.count_triangles(clean).first().triangles == len(want), name


def test_clean_edges(spark):
    got = sorted(tuple(r) for r in graph.clean_edges(_edges(spark, DIRTY)).collect())
    assert got == [(1, 2), (1, 3), (2, 3)]


def test_counts_per_vertex_edge_and_totals(spark):
    clean = graph.clean_edges(_edges(spark, DIAMOND + [(4, 5)]))
    per_vertex = {r.vertex: (r.degree, r.triangles) for r in graph.triangles_per_vertex(clean).collect()}
    assert per_vertex == {1: (2, 1), 2: (3, 2), 3: (3, 2), 4: (3, 1), 5: (1, 0)}
    per_edge = {(r.u, r.v): r.triangles for r in graph.triangles_per_edge(clean).collect()}
    assert per_edge == {(1, 2): 1, (1, 3): 1, (2, 3): 2, (2, 4): 1, (3, 4): 1, (4, 5): 0}
    coeff = {r.vertex: r.coefficient for r in graph.clustering_coefficient(clean).collect()}
    assert coeff == {1: 1.0, 2: 2 / 3, 3: 2 / 3, 4: 1 / 3}
    totals = graph.graph_totals(clean).first()
    assert (totals.edges, totals.vertices, totals.triangles) == (6, 5, 2)
    empty = graph.graph_totals(clean.limit(0)).first()
    assert (empty.edges, empty.vertices, empty.triangles) == (0, 0, 0)


def test_string_vertices(spark):
    rows = [("10.0.0.9", "10.0.0.10"), ("10.0.0.10", "10.0.0.2"), ("10.0.0.9", "10.0.0.2")]
    edges = spark.createDataFrame(rows, "u string, v string")
    got = [tuple(r) for r in graph.list_triangles(graph.clean_edges(edges)).collect()]
    assert got == [("10.0.0.10", "10.0.0.2", "10.0.0.9")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 12)), st.integers(1, 12)), max_size=60))
def test_triangles_equal_brute_force(spark, rows):
    clean = graph.clean_edges(_edges(spark, rows))
    got = [tuple(r) for r in graph.list_triangles(clean).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_triangles(rows)


def test_hub_vertex(spark):
    # One vertex linked to everything plus a ring: the hub closes a triangle with every ring edge.
    ring = [(i, i % 50 + 1) for i in range(1, 51)]
    hub = [(0, i) for i in range(1, 51)]
    clean = graph.clean_edges(_edges(spark, ring + hub))
    got = {tuple(r) for r in graph.list_triangles(clean).collect()}
    assert got == brute_triangles(ring + hub)
    assert len(got) == 50


def test_estimate_is_exact_at_full_fraction_and_close_when_sampled(spark):
    # A made-up graph of 40 five-cliques chained by single links: 400 triangles.
    rows = []
    for g in range(40):
        members = [g * 5 + i for i in range(5)]
        rows += [(a, b) for a, b in itertools.combinations(members, 2)]
        rows.append((g * 5, g * 5 + 5))
    clean = graph.clean_edges(_edges(spark, rows))
    exact = len(brute_triangles(rows))
    assert graph.estimate_triangles(clean).first().triangles_estimate == exact
    estimates = [graph.estimate_triangles(clean, 0.8, seed).first().triangles_estimate for seed in range(6)]
    assert abs(sum(estimates) / len(estimates) - exact) < 0.25 * exact
