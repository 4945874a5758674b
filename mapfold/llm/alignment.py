"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are placed on the bytes of the text. Wherever tokens of both sides end at
the same byte, a group of aligned tokens ends. Tokens of one group are linked, and how many
documents link two ids says how firmly they belong together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mapfold.llm.parts import chunks, cut_parts, gather
from mapfold.llm.pieces import SPACE
from mapfold.session import scratch_path

#: Distinct parts of texts that go to a tokenizer as one string.
GROUP = 500
#: Bytes of text that are aligned together; the tokens of their distinct parts take some hundred times as much memory.
CHUNK = 2_000_000


def read_files(byte_model: str | None = None, piece_model: str | None = None) -> tuple[str, bytes]:
    """A byte-level BPE tokenizer and a SentencePiece model; by default the files of these kinds in the folder TOKENIZER_DIR."""
    with open(byte_model or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        first = f.read()
    with open(piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return first, f.read()


def _byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """Tokens of some texts that stand one after the other, and the groups they fall into."""

    ids: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]
    texts: np.ndarray  # of each group


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each token the token of the other side that covers its first byte."""
    return pd.merge_asof(tokens, others, on="start", by="text", suffixes=("", "_other"))


def align(ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray], bounds: np.ndarray) -> Aligned:
    """Align both sides' tokens of the texts that end at the bytes ``bounds``; ``sizes`` are the tokens' lengths in bytes."""
    sides = []
    for own in sizes:
        ends = np.cumsum(own)
        text = np.searchsorted(bounds, ends)
        sides.append(pd.DataFrame({"start": ends - own, "end": ends, "text": text, "token": np.arange(len(own))}))
    a, b = sides
    forth, back = _covering(a, b), _covering(b, a)
    overlaps = pd.DataFrame(
        {
            "start": np.append(forth["start"], back["start"]),
            "a": np.append(forth["token"], back["token_other"]),
            "b": np.append(forth["token_other"], back["token"]),
            "last": np.append(forth["end"] == forth["end_other"], back["end"] == back["end_other"]),
        }
    )
    # Two tokens that begin together were found from both sides.
    overlaps = overlaps.sort_values("start", kind="stable").drop_duplicates("start")
    last = overlaps["last"].to_numpy()
    group = np.cumsum(last) - last
    of_a, of_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    of_a[overlaps["a"].to_numpy(np.int64)] = group
    of_b[overlaps["b"].to_numpy(np.int64)] = group
    return Aligned(ids, (of_a, of_b), a["text"].to_numpy()[np.searchsorted(of_a, np.arange(last.sum()))])


class PairCoder:
    """Encodes parts of texts with two tokenizers and aligns the tokens."""

    def __init__(self, byte_model: str, piece_model: bytes) -> None:
        self._first = Tokenizer.from_str(byte_model)
        self._first.encode_special_tokens = True
        self._first.model._resize_cache(0)  # no part comes twice
        self._second = SentencePieceProcessor(model_proto=piece_model)
        letters, added = _byte_letters(), self._first.get_added_tokens_decoder()
        names = [self._first.id_to_token(i) or "" for i in range(self._first.get_vocab_size())]
        first = [bytes(letters[c] for c in name) if i not in added else b"" for i, name in enumerate(names)]
        second = []
        for i in range(self._second.vocab_size()):
            piece = self._second.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace(SPACE, " ").encode())
        self._sizes = np.array(list(map(len, first))), np.array(list(map(len, second)))
        # How an id is written within a group, at the end of its side, and at the end of the part.
        self._written = [np.array([f"{i}{sep}" for sep in seps for i in range(len(own))], object) for own, seps in ((first, ",|"), (second, (",", ";", "")))]

    def align(self, parts: list[str]) -> Aligned:
        """Align the tokens of parts that all begin with a space and have no U+2581."""
        # A part that ends with a space is the last of its string: tokens could join that space to the next one.
        stops = sorted({*range(GROUP, len(parts), GROUP), *(i for i, p in enumerate(parts, 1) if p[-1] == " "), len(parts)})
        groups = ["".join(parts[i:j]) for i, j in zip([0, *stops], stops)]
        first = [np.array(e.ids, np.int64) for e in self._first.encode_batch_fast(groups, add_special_tokens=False)]
        second = [np.array(ids, np.int64) for ids in self._second.encode([g[1:] for g in groups], num_threads=1)]
        ids = np.concatenate([*first, np.zeros(0, np.int64)]), np.concatenate([*second, np.zeros(0, np.int64)])
        sizes = self._sizes[0][ids[0]], self._sizes[1][ids[1]]
        bounds = np.cumsum([len(p.encode()) for p in parts], dtype=np.int64)
        if sizes[0].sum() != sizes[1].sum() or (len(bounds) and sizes[0].sum() != bounds[-1]):
            raise ValueError("the tokenizers do not keep every byte of the texts")
        return align(ids, sizes, bounds)

    def write(self, found: Aligned, n_texts: int) -> list[str]:
        """The groups of each text as a string."""
        (a, b), (of_a, of_b) = found.ids, found.groups
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)
        end_a = np.append(of_a[1:] != of_a[:-1], True)[: len(a)]
        end_b = np.append(of_b[1:] != of_b[:-1], True)[: len(b)].astype(np.int64)
        end_b += np.append(found.texts[of_b][1:] != found.texts[of_b][:-1], True)[: len(b)]
        words = np.empty(len(a) + len(b), object)
        words[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[of_a]] = self._written[0][a + end_a * len(self._sizes[0])]
        words[np.arange(len(b)) + np.cumsum(n_a)[of_b]] = self._written[1][b + end_b * len(self._sizes[1])]
        ends = np.cumsum(np.bincount(found.texts, n_a + n_b, n_texts)).astype(np.int64).tolist()
        words = words.tolist()
        return ["".join(words[i:j]) for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _coder(byte_model: str, piece_model: bytes) -> PairCoder:
    return PairCoder(byte_model, piece_model)


class Links(NamedTuple):
    """Linked ids of some texts, packed into one number, and how often each pair is linked in its text."""

    pairs: np.ndarray
    times: np.ndarray
    texts: np.ndarray


def _counted(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in order, and how often the group has each."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, keys >> 32, times


def links(found: Aligned) -> Links:
    """Every two ids that are linked in a group; an id that a group repeats is paired once, with its number."""
    a, of_a, times_a = _counted(found.ids[0], found.groups[0])
    b, of_b, times_b = _counted(found.ids[1], found.groups[1])
    per_group = np.bincount(of_b, minlength=len(found.texts))
    starts = np.cumsum(per_group) - per_group
    partners = gather(np.arange(len(b)), starts[of_a], per_group[of_a])
    own = np.repeat(np.arange(len(a)), per_group[of_a])
    return Links(a[own] << 32 | b[partners], times_a[own] * times_b[partners], found.texts[of_a[own]])


def _usable(texts: pa.Array) -> pa.Array:
    """Texts with a space in front; those without tokens are NULL."""
    texts = texts.cast(pa.large_string())
    good = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.match_substring(texts, SPACE)))
    nothing, space, null = (pa.scalar(t, pa.large_string()) for t in ("", " ", None))
    return pc.if_else(good, pc.binary_join_element_wise(nothing, texts, space), null)


def count_links(docs: DataFrame, files: tuple[str, bytes], text_col: str = "text") -> DataFrame:
    """``pair, n_docs``: in how many rows two ids are linked; ``pair`` has the first side's id in its upper 32 bits."""
    files = docs.sparkSession.sparkContext.broadcast(files)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(*files.value)
        for batch in batches:
            for rows in chunks(batch, 0, CHUNK):
                distinct, codes, bounds = cut_parts(_usable(rows[0]))
                own = links(coder.align(distinct.to_pylist()))
                order = np.argsort(own.texts, kind="stable")
                per_part = np.bincount(own.texts, minlength=len(distinct))
                starts = np.cumsum(per_part) - per_part
                names, numbers = np.unique(own.pairs, return_inverse=True)
                numbers = numbers[order]
                n_docs = np.zeros(len(names), np.int64)
                for i, j in zip(bounds, bounds[1:]):
                    parts = np.unique(codes[i:j])
                    n_docs[gather(numbers, starts[parts], per_part[parts])] += 1  # a repeated index counts once
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n_docs)], names=["pair", "n_docs"])

    pairs = docs.select(F.col(text_col).alias("__text")).mapInArrow(count, "pair long, n_docs long")
    return pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))


def _common(counts: DataFrame, max_pairs: int) -> tuple[int, bool]:
    """The least number of documents that at most ``max_pairs`` pairs reach, and whether pairs stay below it."""
    sizes = counts.groupBy(F.floor(F.log2("n_docs")).cast("int").alias("power")).count().collect()
    total, least = 0, 62
    for power, n in sorted(sizes, reverse=True):
        if total + n > max_pairs:
            return 2**least, True
        total, least = total + n, power
    return 1, False


def _per_text(own: Links, some: np.ndarray, size: int, codes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Some of the parts' links as a list for each text."""
    order = np.flatnonzero(some)
    order = order[np.argsort(own.texts[order], kind="stable")]
    lengths = np.bincount(own.texts[order], minlength=size)
    at = gather(order, (np.cumsum(lengths) - lengths)[codes], lengths[codes])
    ends = np.append(0, np.cumsum(lengths[codes]))[bounds].astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(own.pairs[at]), pa.array(own.times[at])], names=["pair", "times"])
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def _add_rare(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the links whose counts were not broadcast, by a join."""
    path = scratch_path(aligned.sparkSession, "aligned_tokens")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = aligned.sparkSession.read.parquet(path)
    rest = aligned.select("__row", F.explode("__rare").alias("link")).select("__row", "link.*").join(counts, "pair")
    more_best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("__best")
    rest = rest.groupBy("__row").agg(more_best, F.sum(F.col("times") * F.col("n_docs")).alias("__sum"))
    added = {
        "n_best": F.col("n_best") + F.coalesce("__best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("__sum", F.lit(0)),
    }
    return aligned.join(rest, "__row", "left").withColumns(added).drop("__row", "__rare", "__best", "__sum")


def align_tokens(
    docs: DataFrame,
    byte_model: str | None = None,
    piece_model: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_pairs: int = 3_000_000,
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a SentencePiece model (B), one row for each input row.

    Returns ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``. ``groups`` lists the
    ids of each group: ``a1,a2|b1;a3|b2,b3``. Every A token of a group is linked with
    every B token of it. A pair's count is the number of rows that link its ids: ``count_sum``
    adds it up over all links, and ``n_best`` are the links with the highest count of their A id.

    A text has a space put in front. NULL, empty texts and texts with U+2581,
    which B can't tell from a space, have no tokens. Rows that repeat count each on its own. Other columns are not
    read. The counts of at most ``max_pairs`` pairs, the most frequent ones, are broadcast; those of all others are joined.
    """
    spark = docs.sparkSession
    files = read_files(byte_model, piece_model)
    counts_path = scratch_path(spark, "link_counts")
    count_links(docs, files, text_col).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    first = F.shiftright("pair", 32)
    # one row for each id of a vocabulary
    best = counts.groupBy(first.alias("a")).agg(F.max("n_docs").alias("most"))
    counts = counts.join(F.broadcast(best), first == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    least, more = _common(counts, max_pairs)
    common = counts.where(F.col("n_docs") >= least).toArrow()
    order = np.argsort(common["pair"].to_numpy())
    # an entry behind the last one, which no pair equals
    table = [np.append(common[c].to_numpy()[order], end) for c, end in (("pair", 2**63 - 1), ("n_docs", 0), ("best", False))]
    known = spark.sparkContext.broadcast((files, *table))

    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = StructType([*docs.drop("__text").schema])
    for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    schema = schema.add("groups", "string").add("__rare", ArrayType(StructType().add("pair", "long").add("times", "long")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, pairs, n_docs, is_best = known.value
        coder = _coder(*models)
        for batch in batches:
            for rows in chunks(batch, size=CHUNK):
                distinct, codes, bounds = cut_parts(_usable(rows[1]))
                found = coder.align(distinct.to_pylist())
                own = links(found)
                at = np.searchsorted(pairs, own.pairs)
                hit = pairs[at] == own.pairs
                size = len(distinct)
                of_a, of_b = found.texts[found.groups[0]], found.texts[found.groups[1]]
                per_part = [np.bincount(t, minlength=size) for t in (of_a, of_b, found.texts)]
                for some, values in ((slice(None), own.times), (hit, own.times * is_best[at]), (hit, own.times * n_docs[at])):
                    per_part.append(np.bincount(own.texts[some], values[some], size).astype(np.int64))
                sums = [pa.array(np.diff(np.append(0, np.cumsum(p[codes]))[bounds])) for p in per_part]
                written = coder.write(found, size)
                groups = [";".join([written[c] for c in codes[i:j].tolist()]) for i, j in zip(bounds, bounds[1:])]
                rare = _per_text(own, ~hit, size, codes, bounds)
                yield pa.RecordBatch.from_arrays([rows[0], *sums, pa.array(groups, pa.string()), rare], names=schema.names)

    aligned = docs.mapInArrow(measure, schema)
    return _add_rare(aligned, counts.where(F.col("n_docs") < least)) if more else aligned.drop("__rare")
