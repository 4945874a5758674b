"""Mesh face cleaning, over-shared sides and corner-color classes."""

from __future__ import annotations

import random

import pytest

from mapfold.operators import mesh
from mapfold.plans import meshes


def test_clean_faces_merges_rotations_and_drops_broken(spark):
    faces = spark.createDataFrame(
        [
            (1, 7, 1, 2, 3), (2, 5, 3, 1, 2), (3, 9, 2, 1, 3), (3, 9, 2, 1, 3),
            (4, 7, 4, 4, 5), (5, 7, None, 1, 2), (6, 8, 2, 3, 4),
        ],
        "face_id long, mesh_id long, a long, b long, c long",
    )
    got = {(r.a, r.b, r.c): (r.mesh_id, r.faces) for r in mesh.clean_faces(faces).collect()}
    assert got == {(1, 2, 3): (5, 4), (2, 3, 4): (8, 1)}
    assert sorted(tuple(r) for r in mesh.distinct_triangles(faces).collect()) == [(1, 2, 3), (2, 3, 4)]


def test_overshared_sides(spark):
    tri = spark.createDataFrame([(1, 2, 3), (1, 2, 4), (1, 2, 5), (2, 3, 4)], "a long, b long, c long")
    got = [tuple(r) for r in mesh.overshared_sides(tri).collect()]
    assert got == [(1, 2, 3)]


def test_corner_color_classes(spark):
    tri = spark.createDataFrame([(1, 2, 3), (2, 3, 4), (3, 4, 9), (3, 4, 8)], "a long, b long, c long")
    paint = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1), (8, None)], "vertex_id long, color int")
    got = {(r.a, r.b, r.c): r.n_colors for r in mesh.corner_color_classes(tri, paint).collect()}
    assert got == {(1, 2, 3): 1, (2, 3, 4): 2, (3, 4, 9): None, (3, 4, 8): None}


def _pieces(rows) -> set[tuple[int, int, int]]:
    """``mesh_id, piece, faces`` by plain union-find."""
    smallest: dict[tuple, int] = {}
    for r in rows:
        corners = {r.a, r.b, r.c}
        if None not in corners and len(corners) == 3:
            face = (r.mesh_id, *sorted(corners))
            smallest[face] = min(smallest.get(face, r.face_id), r.face_id)
    root = {i: i for i in smallest.values()}

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    on_side: dict[tuple, int] = {}
    for (m, a, b, c), i in smallest.items():
        for side in ((m, a, b), (m, a, c), (m, b, c)):
            low, high = sorted((find(i), find(on_side.setdefault(side, i))))
            root[high] = low
    found: dict[tuple[int, int], int] = {}
    for (m, *_), i in smallest.items():
        found[m, find(i)] = found.get((m, find(i)), 0) + 1
    return {(m, piece, n) for (m, piece), n in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surface_pieces_equal_union_find(spark, data_root, folder):
    base = str(data_root / folder)
    expected = _pieces(spark.read.parquet(f"{base}/scan_faces.parquet").collect())
    got = [tuple(r) for r in meshes.mesh_components(spark, base).select("mesh_id", "piece", "faces").collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_surface_pieces_follow_long_strips_and_part_at_single_corners(spark):
    strip = [(i, 1, i, i + 1, i + 2) for i in range(1, 400)]
    # touches the strip in vertex 1 only; the last face lists corners of the strip under another mesh
    faces = [*strip, (900, 1, 1, 2000, 2001), (901, 2, 1, 2, 3)]
    got = mesh.surface_pieces(spark.createDataFrame(faces, "face_id long, mesh_id long, a long, b long, c long"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 399), (1, 900, 1), (2, 901, 1)}


def _plain_directions(faces):
    """Faces turned by walking from neighbor to neighbor."""
    kept = {(m, *sorted(t)) for m, *t in faces if None not in t and len(set(t)) == 3}
    by_side = {}
    for m, a, b, c in kept:
        for side, upwards in (((a, b), 1), ((b, c), 1), ((a, c), 0)):
            by_side.setdefault((m, side), []).append(((m, a, b, c), upwards))
    near = {}
    for found in by_side.values():
        if len(found) == 2:
            (f, x), (g, y) = found
            near.setdefault(f, []).append((g, x == y))
            near.setdefault(g, []).append((f, x == y))
    seen, result = {}, set()
    for first in sorted(kept):
        if first in seen:
            continue
        seen[first], piece, agreed = False, [first], True
        for f in piece:
            for g, flip in near.get(f, ()):
                if g not in seen:
                    seen[g] = seen[f] ^ flip
                    piece.append(g)
                agreed &= seen[g] == seen[f] ^ flip
        result |= {(m, a, *((c, b) if agreed and seen[m, a, b, c] else (b, c)), agreed) for m, a, b, c in piece}
    return result


def test_neighbors_run_round_in_the_same_sense(spark):
    rng = random.Random(6)
    strip = [(1, i, i + 1, i + 2) for i in range(60)]
    moebius = [(2, i % 7, (i + 1) % 7, (i + 2) % 7) for i in range(7)]
    grid = [(3, *t) for x in range(6) for y in range(6) for p in [10 * x + y] for t in ((p, p + 1, p + 10), (p + 1, p + 10, p + 11))]
    odd = [(3, 0, 1, 99), (4, 1, 1, 2), (4, None, 1, 2), (5, 7, 8, 9), (5, 9, 8, 7)]
    faces = [(m, *rng.sample(t, 3)) for m, *t in strip + moebius + grid + odd + strip[:5]]
    turned, disagreeing = mesh.turn_faces(spark.createDataFrame(faces, "mesh_id long, a long, b long, c long").repartition(5))
    found = list(map(tuple, turned.collect()))
    assert set(found) == _plain_directions(faces) and len(found) == len(set(found))
    assert [tuple(r) for r in disagreeing.collect()] == [(2, 0, 1, 2, 7)]
