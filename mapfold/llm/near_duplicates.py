"""Near-duplicate documents by MinHash signatures in an inverted index.

Each document's set of word shingles gives a signature of some coordinates.
Documents are posted under every coordinate and its value; two that meet there and
collide in enough of the minima behind the coordinates are candidates, and the full sets decide. Documents with
equal sets are one class from the start. In a posting list, documents are
compared with a few leading ones instead of each with each: what is linked to
the same leader needs no further comparison, so a group of any size costs a few
comparisons for each of its members. Lists that still hold unlinked groups are
gone through once more, short ones pair by pair and long ones with other leaders.
What is then still unlinked in long lists is compared in full; lists too long for that
are split by further coordinates first. So the number of jobs does not depend on how many groups meet in a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfold.llm.shingles import mix, shingle_sets
from mapfold.operators.components import merge_components
from mapfold.session import checkpoint_root

COORDINATES = 24
#: Minima that make up one coordinate, so that documents with little in common rarely collide.
MINIMA = 3
#: A linked pair goes unnoticed by the index with at most this probability.
MISSED = 2e-4
#: Posting lists up to this length are compared pair by pair.
SHORT_LIST = 32
#: Leading documents of a longer list that is gone through once more.
LEADERS = 4
#: Lists with more documents outside their largest group than this are split before they are compared in full.
STRANGERS = 1024
#: Documents of a list that one step of a full comparison takes.
CHUNK = 512

_rng = np.random.Generator(np.random.PCG64(7))
_FLIP = _rng.integers(0, 2**64, (COORDINATES * MINIMA, 1), dtype=np.uint64)
_FACTOR = _rng.integers(0, 2**64, (COORDINATES * MINIMA, 1), dtype=np.uint64) | np.uint64(1)
_JOIN = _rng.integers(0, 2**64, MINIMA, dtype=np.uint64) | np.uint64(1)


def needed_matches(p: float, total: int, missed: float = MISSED) -> int:
    """The most of ``total`` values that all but a share ``missed`` of pairs have in common, if each is equal with chance ``p``."""
    below = 0.0
    for n in range(total):
        below += comb(total, n) * p**n * (1 - p) ** (total - n)
        if below > missed:
            return max(1, n)
    return total


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of a set of hashed shingles, and one byte of each minimum that they are made of."""
    lowest = np.full(len(_FLIP), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, ((shingles[i : i + 4096] ^ _FLIP) * _FACTOR).min(1))
    lowest = mix(lowest)
    return mix((lowest.reshape(-1, MINIMA) * _JOIN).sum(1, dtype=np.uint64)).view(np.int64), lowest.astype(np.uint8).view(np.int8)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """``id, n, digest, coordinates, minima`` of documents ``id, text``; without words the last three are NULL."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found, minima = [], [], [], []
            for s in shingle_sets(batch[1], width):
                sizes.append(len(s))
                # two sums of differently mixed hashes tell sets apart with 128 bits
                digests.append(np.array([mix(s ^ f).sum(dtype=np.uint64) for f in _FLIP[:2, 0]]).tobytes() if len(s) else None)
                places, lowest = signature(s) if len(s) else (None, None)
                found.append(places)
                minima.append(lowest)
            arrays = [batch[0], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            arrays += [pa.array(found, pa.list_(pa.int64())), pa.array(minima, pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n", "digest", "coordinates", "minima"])

    return docs.mapInArrow(sign, "id long, n long, digest binary, coordinates array<long>, minima array<tinyint>")


def _full_sets(docs: DataFrame, named: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of the documents whose ``id`` is in ``named``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch[1], width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[0], found], names=["id", "shingles"])

    return docs.join(named, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(sets, "id long, shingles binary").checkpoint()


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch[2], batch[3]):
                keep.append(_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), percent))
            yield pa.RecordBatch.from_arrays([batch[0], batch[1]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = _full_sets(docs, named, width)
    side = lambda name: full.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _alike(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _collisions(a: Column | str, b: Column | str) -> Column:
    """In how many values two signatures are equal."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _led(open_lists: DataFrame, order: list, percent: int, matches: int = 0) -> DataFrame:
    """Pairs of each document with the leaders of its lists: those that come first in each of the orders.

    Sets whose sizes differ by more than their likeness allows are not paired. With
    ``matches``, the lists hold ``minima``, and fewer collisions make no pair either:
    documents that have just one common passage would all meet.
    """
    known = ["id", "n", "component", *(["minima"] if matches else [])]
    leaders = open_lists.groupBy("posting").agg(F.array(*[F.min(F.struct(o.alias("o"), *known)) for o in order]).alias("leaders"))

    def apart(leader: Column) -> Column:
        fits = (leader.component != F.col("component")) & _alike(F.col("n"), leader.n, percent)
        return fits & (_collisions("minima", leader.minima) >= matches) if matches else fits

    led = open_lists.join(leaders, "posting").select("id", F.transform(F.filter("leaders", apart), lambda leader: leader.id).alias("by"))
    # a document often meets the same leader in several lists
    led = led.where(F.size("by") > 0).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("by"))).alias("by"))
    return led.select(F.explode("by").alias("a"), F.col("id").alias("b"))


def _contested(lists: DataFrame) -> DataFrame:
    """Lists that hold several components: ``posting, size, main, strangers``, the largest component and how many are outside it."""
    sizes = lists.groupBy("posting", "component").agg(F.count("*").alias("members"))
    found = sizes.groupBy("posting").agg(F.sum("members").alias("size"), F.max(F.struct("members", "component")).alias("top"))
    return found.select("posting", "size", F.col("top.component").alias("main"), (F.col("size") - F.col("top.members")).alias("strangers")).where("strangers > 0")


def _across(lists: DataFrame, percent: int, matches: int, level: int) -> DataFrame:
    """Links ``a, b`` that join all components with similar documents in a list.

    One of each two documents in different components is outside the list's
    largest component. Those documents meet every chunk of the list, so no task has
    to hold a whole list. Two documents are compared in one list only, that of
    their first ``level`` common coordinates.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, n, component, main, home, chunk, place = (
            table[name].to_numpy() for name in ("id", "n", "component", "main", "home", "chunk", "place")
        )
        rows = lambda name: table[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        minima, before = rows("minima"), rows("coordinates")[:, : place[0] + 1]
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        joined: dict[int, int] = {}

        def top(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        links = []
        here, stranger = home == chunk, component != main
        for i in np.flatnonzero(stranger):
            fits = here & (component != component[i]) & (~stranger | (ids < ids[i]))
            other = np.flatnonzero(fits & (np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * percent))
            other = other[(minima[other] == minima[i]).sum(1) >= matches]
            for j in other[(before[other] == before[i]).sum(1) == level]:
                a, b = top(component[i]), top(component[j])
                if a != b and _similar(sets[i], sets[j], percent):
                    joined[a] = b
                    links.append((ids[i], ids[j]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    chunks = F.ceil(F.col("size") / CHUNK)
    dealt = lists.withColumn("home", F.pmod(F.xxhash64("id"), chunks))
    everywhere = F.when(F.col("component") != F.col("main"), F.sequence(F.lit(0).cast("long"), chunks - 1)).otherwise(F.array("home"))
    return dealt.withColumn("chunk", F.explode(everywhere)).groupBy("posting", "chunk").applyInArrow(compare, "a long, b long")


def _left_over(lists: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int, matches: int, depth: int) -> DataFrame:
    """Links ``a, b`` of all similar documents in ``lists`` (``posting, place, id, n, component``) that are still apart.

    A list with many strangers is split by the values of later coordinates. Documents
    that are alike have ``depth`` coordinates in common and so meet again in
    a part; lists of that many common coordinates are compared whatever their length.
    """
    lists = lists.join(_contested(lists), "posting").checkpoint()
    known = classes.select("id", "coordinates", "minima").join(_full_sets(docs, lists.select("id").distinct(), width), "id")
    links = []
    for level in range(1, depth + 1):
        full = lists if level == depth else lists.where(F.col("strangers") <= STRANGERS)
        links.append(_across(full.join(known, "id"), percent, matches, level).checkpoint())
        lists = lists.where(F.col("strangers") > STRANGERS)
        if level == depth or lists.isEmpty():
            break
        places = F.transform("coordinates", lambda value, place: F.struct(place.alias("next"), value.alias("value")))
        parts = lists.join(classes.select("id", "coordinates"), "id").select("posting", "place", "id", "n", "component", F.inline(places))
        parts = parts.where("next > place").select(F.xxhash64("posting", "next", "value").alias("posting"), F.col("next").alias("place"), "id", "n", "component")
        lists = parts.join(_contested(parts), "posting").checkpoint()
    return reduce(DataFrame.union, links)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Two documents are linked if their sets of ``width``-word shingles (words end at ASCII white
    space, A-Z count as a-z) have at least ``percent`` % of their union in common. Returns for
    every input row ``id_col, n_shingles, component_id, kept``: the size of the set, the smallest
    id that links lead to, and whether that is the row's own. A text of fewer words has them
    all as its one shingle; one without words, or NULL, is linked with nothing. A row without
    an id is kept and has no component. Rows that repeat an id are one document and get
    the same answer. Other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signed(docs, width).checkpoint()
    usable = signed.where("id is not null and digest is not null")
    classes = usable.groupBy("digest").agg(F.min(F.struct("id", "n", "coordinates", "minima")).alias("head")).select("digest", "head.*").checkpoint()
    # who matches in that many coordinates matches in one of the first ones
    common = needed_matches((percent / 100) ** MINIMA, COORDINATES)
    first = F.slice("coordinates", 1, COORDINATES - common + 1)
    # single minima tell likely links from documents that have some passages in common
    matches = needed_matches(percent / 100, COORDINATES * MINIMA, MISSED / 10)
    postings = classes.select("id", "n", F.posexplode(first).alias("place", "value")).select("id", "n", "place", F.xxhash64("place", "value").alias("posting"))
    lengths = postings.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1")
    postings = postings.join(lengths, "posting").checkpoint()
    central = postings.groupBy("id").agg(F.sum("length").alias("weight"))
    labels = central.select("id", F.col("id").alias("component")).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda name: classes.select(F.col("id").alias(name), F.col("minima").alias(f"of_{name}"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(_collisions("of_a", "of_b") >= matches).select("a", "b").checkpoint()
        return _confirmed(pairs, docs, width, percent).checkpoint()

    # the document whose values most others share is likely the one that the others were made from
    apart = postings.join(central, "id").withColumn("component", F.col("id"))
    labels = merge_components(labels, linked(_led(apart, [-F.col("weight")], percent)))
    held = postings.join(labels, "id")
    mixed = held.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = held.join(mixed.select("posting"), "posting", "left_semi").checkpoint()
    long = open_lists.where(F.col("length") > SHORT_LIST).join(classes.select("id", "minima"), "id")
    pairs = _led(long, [F.xxhash64("id", F.lit(i)) for i in range(LEADERS)], percent, matches)
    short = open_lists.where(F.col("length") <= SHORT_LIST).select("posting", "id", "n", "component")
    other = short.select("posting", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"))
    cross = short.join(other, "posting").where(F.expr("component < cb") & _alike(F.col("n"), F.col("nb"), percent))
    labels = merge_components(labels, linked(pairs.union(cross.select(F.col("id").alias("a"), "b"))))
    # other leaders may still have links that these did not show
    long = postings.where(F.col("length") > SHORT_LIST).join(labels, "id").select("posting", "place", "id", "n", "component")
    labels = merge_components(labels, _left_over(long, classes, docs, width, percent, matches, common))
    heads = classes.join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.join(heads, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
