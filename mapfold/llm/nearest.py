"""Nearest neighbors by inner product, found with a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on; each of them splits at the median of what reaches it.
SAMPLE_ROWS = 20_000

#: Depth of the largest trees. A query is sent to a share of all leaves, so their number must not grow with the table.
MAX_DEPTH = 6

#: Vectors, or queries, of a leaf that are compared at once; larger leaves are split among tasks.
PART_ROWS = 50_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class Forest:
    """Trees whose every node splits space by a random plane.

    Vectors are lengthened by one component that gives all of them the norm of
    the longest, so that the nearest by angle is the one with the largest inner
    product. A node at depth d and place p has the number 2**d + p; leaves are
    numbered through all trees.
    """

    def __init__(self, sample: np.ndarray, norm: float, trees: int, depth: int, seed: int = 0) -> None:
        self.norm, self.depth = norm, depth
        rng = np.random.default_rng(seed)
        sample = self._lengthen(sample)
        self.planes = rng.normal(size=(trees, 2**depth, sample.shape[1]))
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, 2**depth))
        for t in range(trees):
            at = np.ones(len(sample), np.int64)
            for level in range(depth):
                side = np.einsum("ij,ij->i", sample, self.planes[t][at])
                for node in range(2**level, 2 ** (level + 1)):
                    if (here := at == node).any():
                        self.cuts[t, node] = np.median(side[here])
                at = 2 * at + (side > self.cuts[t][at])

    def _lengthen(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.norm**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        vectors = self._lengthen(vectors)
        found = []
        for t in range(len(self.planes)):
            at = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.planes[t][at])
                at = 2 * at + (side > self.cuts[t][at])
            found.append(t * 2**self.depth + at - 2**self.depth)
        return np.column_stack(found)

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of one queue that all trees share, those whose planes are passed by the least first."""
        side = self.planes @ np.append(query, 0.0) - self.cuts
        agenda = [(0.0, t, 1) for t in range(len(self.planes))]
        found: list[int] = []
        while agenda and len(found) < visits:
            far, t, node = heappop(agenda)
            while node < 2**self.depth:
                s = side[t, node]
                heappush(agenda, (far + s * s, t, 2 * node + (s <= 0)))
                node = 2 * node + (s > 0)
            found.append(t * 2**self.depth + node - 2**self.depth)
        return found


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.ListArray:
    """For each query its ``k`` nearest rows, as their negative exact scores and ids, equal scores by smaller id."""
    ends, far, near = [0], [], []
    k = min(k, len(ids))
    step = max(1, 2_000_000 // max(1, len(ids)))
    for start in range(0, len(queries) if k else 0, step):
        block = queries[start : start + step]
        rough = block @ vectors.T
        last = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
        slack = 1e-12 * np.abs(rough).max(axis=1)  # rounding may swap rows that are equally near
        row, item = np.nonzero(rough >= (last - slack)[:, None])
        score = [(block[row[i : i + 50_000]] * vectors[item[i : i + 50_000]]).sum(-1) for i in range(0, len(row), 50_000)]
        score = -np.concatenate(score)
        order = np.lexsort((ids[item], score, row))
        first = np.searchsorted(row, np.arange(len(block)))
        order = order[(first[:, None] + np.arange(k)).ravel()]
        far.append(score[order])
        near.append(ids[item[order]])
        ends.extend(range(ends[-1] + k, ends[-1] + k * len(block) + 1, k))
    ends = ends if k else [0] * (len(queries) + 1)
    pairs = [pa.array(np.concatenate([np.zeros(0), *far])), pa.array(np.concatenate([np.zeros(0, np.int64), *near]))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(pairs, names=["far", "id"]))


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 4,
    leaf_rows: int = 1000,
    visited: float = 0.25,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` other rows with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, with ranks from 1 and equal scores by
    smaller id; a query gets fewer rows only if there are fewer others. The
    trees are fitted on ``SAMPLE_ROWS`` rows picked by a hash of the id; every row is in
    the index. ``visited`` is the share of all leaves that a query looks into: more
    finds more. Vectors that are NULL, zero, hold NULL or non-finite components or differ
    in length from most take no part, nor do rows without an id. Of equal vectors only the
    ``k + 1`` smallest ids are indexed, which is all that a query can need.
    Repeated rows count once. Other columns are not read.

    Rows sent between tasks grow with the table, and no task holds more than ``PART_ROWS`` vectors and
    as many queries of a leaf. The products of queries and vectors still grow with the square of the table.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    facts = rows.agg(F.mode(F.size("vector"), True).alias("size"), F.count("*").alias("n"), F.count_if("asks").alias("asked")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not facts.n:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == facts["size"])
    norm = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] ** 0.5
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    # a leaf needs some rows of the sample to be cut in half
    depth = max(0, min(MAX_DEPTH, int(np.ceil(np.log2(facts.n / leaf_rows))), int(np.log2(max(1, len(sample) / 8)))))
    forest = spark.sparkContext.broadcast(Forest(sample, norm, trees, depth))
    visits = max(trees, int(np.ceil(visited * trees * 2**depth)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(_matrix(batch["vector"]))
                for t in range(leaves.shape[1]):
                    yield pa.RecordBatch.from_arrays([pa.array(leaves[:, t]), *batch.columns], names=["leaf", "id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, 10_000 // visits)  # each query is repeated for all its leaves
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found = [forest.value.search(q, visits) for q in _matrix(part["vector"])]
                again = part.take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([pa.array([leaf for f in found for leaf in f]), *again.columns], names=["leaf", "id", "vector"])

    def look(queries: pa.Table, items: pa.Table) -> pa.Table:
        near = _best(_matrix(queries["vector"]), _matrix(items["vector"]), items["id"].to_numpy(), k + 1)
        return pa.table({"id": queries["id"], "version": queries["version"], "near": near})

    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    items = rows.select("id", "vector").distinct().withColumn("nth", nth).where(F.col("nth") <= k + 1).select("id", "vector")
    asked = rows.where("asks").select("id", "vector").distinct()
    # Every part of a leaf's vectors meets every part of its queries.
    own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    item_parts, query_parts = (int(np.ceil(n / PART_ROWS)) or 1 for n in (facts.n / 2**depth, facts.asked))
    indexed = items.mapInArrow(index, "leaf long, id long, vector array<double>")
    indexed = indexed.select("*", own(item_parts).alias("items"), every(query_parts).alias("queries"))
    # An id may stand for several vectors.
    asking = asked.mapInArrow(ask, "leaf long, id long, vector array<double>").withColumn("version", F.xxhash64("vector"))
    asking = asking.select("*", own(query_parts).alias("queries"), every(item_parts).alias("items"))
    part = ["leaf", "items", "queries"]
    found = asking.groupBy(*part).cogroup(indexed.groupBy(*part)).applyInArrow(look, "id long, version long, near array<struct<far:double,id:long>>")
    near = found.groupBy("id", "version").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    # A vector is found once in a tree at most.
    near = near.select("id", F.array_distinct(F.slice("near", 1, trees * (k + 1))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n.id != F.col("id")), 1, k)
    return (
        near.select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "other"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("vec_id"), (-F.col("other.far")).alias("score"))
    )
