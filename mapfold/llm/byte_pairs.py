"""Byte-level BPE as a tree reduction: both halves are encoded, then joined where they meet.

An encoding is right exactly if every two neighboring tokens stay as they are
when their bytes are encoded alone. (Were another merge done in the whole text, the first one
across a border of two tokens would also be done in the bytes of these two.) So two encodings
can be joined by encoding anew a few tokens on either side of the border, and more of
them until both edges of that window are stable in this sense.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from mapfold.llm.parts import chunks, cut_parts, gather

#: How a text is split before encoding; every match is encoded separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: Ids that are decoded at once, at the leaves of the tree.
LEAF_IDS = 4096
#: Bytes of a window up to which looking through all neighbors for each merge is faster than an agenda.
SHORT_WINDOW = 48


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def tree_coder(ranks: bytes) -> TreeCoder:
    """The coder of a rank file's content; a worker keeps it, with what it remembers, for its next task."""
    lines = map(bytes.split, filter(bytes.strip, ranks.splitlines()))
    return TreeCoder({base64.b64decode(token): int(rank) for token, rank in lines})


class TreeCoder:
    """Encodes and decodes byte strings; remembers at most ``max_known`` encodings of each kind."""

    def __init__(self, ranks: dict[bytes, int], max_known: int = 120_000) -> None:
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self._ranks, self._max_known = ranks, max_known
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._never = max(self._bytes) + 1
        self._split = regex.compile(SPLIT)
        self._halves: dict[bytes, tuple[int, ...]] = {}
        self._pairs: dict[tuple[int, int], tuple[int, ...]] = {}
        self._texts: dict[str, bytes] = {}

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Ids of a window: the neighbors with the lowest rank are merged first, equal ones from left to right."""
        ranks = self._ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        if len(data) <= SHORT_WINDOW:
            never = self._never
            found = [ranks.get(p, never) for p in map(bytes.__add__, parts, parts[1:])]
            while found and (best := min(found)) < never:
                i = found.index(best)
                parts[i : i + 2] = (parts[i] + parts[i + 1],)
                del found[i]
                if i < len(found):
                    found[i] = ranks.get(parts[i] + parts[i + 1], never)
                if i:
                    found[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
            return tuple(map(ranks.__getitem__, parts))
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(ranks[p], i, p) for i, p in enumerate(map(bytes.__add__, parts, parts[1:])) if p in ranks]
        heapify(agenda)
        while agenda:
            _, i, token = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != token:
                continue  # one of the two has gone into another token
            parts[i], parts[j] = token, b""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (new := token + parts[k]) in ranks:
                    heappush(agenda, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + token) in ranks:
                heappush(agenda, (ranks[new], h, new))
        return tuple(ranks[p] for p in parts if p)

    def _window(self, ids: tuple[int, ...]) -> tuple[int, ...]:
        """The bytes of some neighboring tokens encoded anew."""
        if len(ids) != 2:
            return self._merge(self.decode(ids))
        found = self._pairs.get(ids)
        if found is None:
            if len(self._pairs) >= self._max_known:
                self._pairs.clear()
            found = self._pairs[ids] = self._merge(self._bytes[ids[0]] + self._bytes[ids[1]])
        return found

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two byte strings together, from the encoding of each.

        Tokens that are neighbors in one of the two encodings are stable, so an edge is looked at only if its token is new.
        """
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(width, len(right))
            middle = self._window(left[a:] + right[:b])
            if a and middle[0] != left[a] and self._window(edge := (left[a - 1], middle[0])) != edge:
                width *= 2
            elif b < len(right) and middle[-1] != right[b - 1] and self._window(edge := (middle[-1], right[b])) != edge:
                width *= 2
            else:
                return left[:a] + middle + right[b:]

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        """Ids of a byte string that is not empty, by merges alone."""
        if len(data) == 1:
            return (self._ranks[data],)
        found = self._halves.get(data)
        if found is None:
            half = len(data) // 2
            found = self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))
            if len(data) <= 16:
                if len(self._halves) >= self._max_known:
                    self._halves.clear()
                self._halves[data] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers; a match of the split pattern that is a token itself keeps that token's id."""
        found = self._texts.get(text)
        if found is None:
            ids: list[int] = []
            for match in self._split.findall(text):
                data = match.encode()
                rank = self._ranks.get(data)
                ids += self.encode_bytes(data) if rank is None else (rank,)
            found = array("i", ids).tobytes()
            if len(text) <= 64:
                if len(self._texts) >= self._max_known:
                    self._texts.clear()
                self._texts[text] = found
        return found

    def decode(self, ids: tuple[int, ...] | list[int]) -> bytes:
        """Bytes of some ids: those of the left half, then those of the right half."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``id_col, ids``, one row for each input row.

    ``ranks`` is the path of a rank file, see ``read_ranks``. A NULL or empty text has no ids;
    strings of special tokens are ordinary text. Other columns are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = StructType([*docs.drop("__text").schema]).add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tree_coder(table.value)
        for batch in batches:
            for rows in chunks(batch):
                distinct, codes, bounds = cut_parts(rows[1])
                found = [coder.encode(part) for part in distinct.to_pylist()]
                lengths = np.array([len(f) for f in found], np.int64) // 4
                ids = gather(np.frombuffer(b"".join(found), np.int32), (np.cumsum(lengths) - lengths)[codes], lengths[codes])
                ends = np.append(0, np.cumsum(lengths[codes]))[bounds]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([rows[0], lists], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode lists of ids: ``id_col, bytes``; NULL or no ids give no bytes.

    Bytes are not turned into a string, as ids need not end with a whole
    character. An id that the vocabulary lacks raises an error. Other columns are not read.
    """
    table = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    encoded = encoded.select(F.col(id_col), F.col(ids_col).alias("__ids"))
    schema = StructType([*encoded.drop("__ids").schema]).add("bytes", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tree_coder(table.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                found = [coder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else b"" for ids in rows[1]]
                yield pa.RecordBatch.from_arrays([rows[0], pa.array(found, pa.binary())], names=schema.names)

    return encoded.mapInArrow(decode, schema)
