"""SentencePiece encoding in which merges are left out at random, by a seed."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from mapfold.llm.pieces import SPACE, byte_ids, read_pieces

WORDS = re.compile(r" *[^ ]+| +")

#: A text's own U+2581 must not turn into a space: it is encoded as bytes.
OWN_MARK = "\0▁\0"


#: More merges than any word has.
NEVER = 1 << 62
#: Longer parts of words are encoded anew when one of their merges is left out.
LONG_PART = 32


class _Parts(dict):
    """``(part, skips)``: ids of a part of a word, and how many merges were tried after the last one left out."""

    def __init__(self, coder: MergeCoder) -> None:
        self._coder = coder

    def __missing__(self, key: tuple[str, tuple[int, ...]]) -> tuple[bytes, int]:
        ids, left = self._coder.encode_word(key[0], iter((*key[1], NEVER)))
        self[key] = found = array("i", ids).tobytes(), NEVER - left
        return found


class _Words(dict):
    """Ids of whole words without dropout, the number of their merges, and their parts.

    Where two neighboring characters stand together in no piece, no merge can
    join them. There a word is cut, as before most punctuation.
    """

    def __init__(self, joined: set[str], parts: _Parts) -> None:
        self._joined, self._parts = joined, parts

    def __missing__(self, word: str) -> tuple[bytes, int, list[str]]:
        cuts = [i for i, pair in enumerate(map("".join, zip(word, word[1:])), 1) if pair not in self._joined]
        parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
        ids, tries = zip(*(self._parts[p, ()] for p in parts))
        self[word] = found = b"".join(ids), sum(tries), parts
        return found


class MergeCoder:
    """Byte-pair encoding by an agenda of merges, best first; each may be skipped.

    Every merge of every word of a text is skipped or not on its own. Drawn is how many
    merges are kept until the next skip, from the seed and the document's key, so the same
    input always gives the same ids. Only what does not depend on the document is
    remembered: the ids of a word for given skips.
    """

    def __init__(self, pieces: list[tuple[str, float]], dropout: float, seed: int, max_words: int = 1_200_000) -> None:
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be from 0 to 1")
        self.seed, self.max_words = seed, max_words
        self._dropout = dropout
        used = [(p, -score, i) for i, (p, score) in enumerate(pieces) if p and not re.fullmatch(r"<0x[0-9A-F]{2}>", p)]
        self._rank, self._id = {p: r for p, r, _ in used}, {p: i for p, _, i in used}
        plain = [p.replace(SPACE, " ") for p, _, _ in used]
        self.joined = {a + b for p in plain for a, b in zip(p, p[1:])}
        self._bytes = byte_ids(pieces)
        self._parts = _Parts(self)
        self._words = _Words(self.joined, self._parts)

    def encode_word(self, word: str, gaps: Iterator[int]) -> tuple[list[int], int]:
        """Ids of one word with the spaces before it, and what is left of the last gap; ``gaps`` are the merges kept before each skip."""
        rank, left = self._rank, next(gaps)
        parts = [OWN_MARK if c == SPACE else SPACE if c == " " else c for c in word]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        # equally good merges go from left to right
        agenda = [(rank[p], i, p) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in rank]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != piece:
                continue  # one of its parts has gone into another piece
            if not left:
                left = next(gaps)
                continue
            left -= 1
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (new := piece + parts[k]) in rank:
                    heappush(agenda, (rank[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + piece) in rank:
                heappush(agenda, (rank[new], h, new))
        ids = []
        for p in parts:
            if p in rank:
                ids.append(self._id[p])
            elif p:
                ids += [self._bytes[b] for b in (SPACE if p == OWN_MARK else p).encode()]
        return ids, left

    def encode(self, text: str, key: str) -> bytes:
        """Ids of a text as 32-bit numbers; like SentencePiece, it puts a space in front."""
        gaps = self._gaps(key)
        left, found = next(gaps), []
        for word in WORDS.findall(" " + text) if text else ():
            ids, tries, parts = self._words[word]
            if left >= tries:
                left -= tries
                found.append(ids)
                continue
            for part in parts:
                ids, left = self._dropped(part, left, gaps)
                found.append(ids)
        if len(self._words) + len(self._parts) > self.max_words:
            self._words.clear()
            self._parts.clear()
        return b"".join(found)

    def _gaps(self, key: str) -> Iterator[int]:
        if not self._dropout:
            yield from repeat(NEVER)
        rng = np.random.Generator(np.random.PCG64(xxhash.xxh64_intdigest(key, self.seed & (2**64 - 1))))
        while True:
            yield from (rng.geometric(self._dropout, 256) - 1).tolist()

    def _dropped(self, part: str, left: int, gaps: Iterator[int]) -> tuple[bytes, int]:
        if len(part) > LONG_PART:
            ids, left = self.encode_word(part, chain([left], gaps))
            return array("i", ids).tobytes(), left
        skips: tuple[int, ...] = ()
        while True:
            ids, tries = self._parts[part, skips]
            if left >= tries:
                return ids, left - tries
            skips, left = (*skips, left), next(gaps)


_known: dict[tuple, MergeCoder] = {}


def encode_with_dropout(
    docs: DataFrame,
    model: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text with merge dropout: ``id_col, ids``, one row for each input row.

    ``model`` is the path of a SentencePiece BPE model with byte pieces, see
    ``read_pieces``. With ``dropout`` 0 the ids are those of SentencePiece, at 1 every
    character stands alone; another ``seed`` gives other segmentations. All of
    them decode to the same text. A NULL or empty text has no ids. Equal rows get
    equal ids; other columns are not read.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model))
    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = StructType([*docs.drop("__text").schema]).add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = (dropout, seed, len(pieces.value), hash(tuple(pieces.value)))
        if settings not in _known:
            _known.clear()
            _known[settings] = MergeCoder(pieces.value, dropout, seed)
        coder = _known[settings]
        for batch in batches:
            found = [coder.encode(t.as_py() or "", str(i)) for i, t in zip(batch[0], batch[1])]
            yield pa.RecordBatch.from_arrays([batch[0], _lists(found)], names=schema.names)

    return docs.mapInArrow(encode, schema)


def _lists(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))


def decode_pieces(encoded: DataFrame, model: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode lists of ids: ``id_col, text``; NULL or no ids give an empty text, control ids nothing.

    Other columns are not read.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(read_pieces(model))
    encoded = encoded.select(F.col(id_col), F.col(ids_col).alias("__ids"))
    schema = StructType([*encoded.drop("__ids").schema]).add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = [p.replace(SPACE, " ").encode() for p, _ in pieces.value]
        for b, i in enumerate(byte_ids(pieces.value)):
            strings[i] = bytes([b])
        for batch in batches:
            texts = []
            for ids in batch[1]:
                data = b"".join(map(strings.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                texts.append(data.removeprefix(b" ").decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(decode, schema)
