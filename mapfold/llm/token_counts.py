"""Numbers of tokens under a unigram model, worked out once for each shared prefix."""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mapfold.llm.pieces import SPACE, UNRANKED, read_pieces

#: Bytes of text whose distinct words are looked up together.
CHUNK_BYTES = 6_000_000


def piece_scores(pieces: list[tuple[str, float]]) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces.

    Scores of a BPE model are ranks, the most useful piece first; a piece's
    probability is taken to fall with its rank, as word frequencies do. Pieces
    that only encode runs of spaces are left out.
    """
    return {
        p: -math.log(i + 2)
        for i, (_, p) in enumerate(
            sorted((-s, p) for p, s in pieces if p and s > UNRANKED and not re.fullmatch(r"<0x[0-9A-F]{2}>", p))
        )
    }


class CountingTrie:
    """Distinct words in a trie whose nodes hold the best score of their prefix and its number of tokens.

    A node needs only the nodes above it, so words that begin alike share the
    work for what they have in common. Of equally good segmentations the one
    with fewer tokens counts. A character that no piece covers takes a token
    for each of its bytes.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 1_500_000) -> None:
        self._scores, self._max_nodes = scores, max_nodes
        self._longest = max(map(len, scores), default=1)
        self._byte = min(scores.values(), default=0.0) - 1.0
        self._empty()

    def _empty(self) -> None:
        self._next: dict[int, int] = {}
        self._best, self._tokens = array("d", [0.0]), array("l", [0])

    def count(self, word: str) -> int:
        """Tokens of a word, which are stored at the node where it ends."""
        if len(self._best) > self._max_nodes:
            self._empty()
        node, follow = 0, self._next
        path = [0]
        for i, c in enumerate(word, 1):
            edge = node << 21 | ord(c)
            node = follow.get(edge, -1)
            if node < 0:
                node = follow[edge] = len(self._best)
                self._extend(word, i, path)
            path.append(node)
        return self._tokens[node]

    def _extend(self, word: str, end: int, path: list[int]) -> None:
        """Add the node of ``word[:end]``; ``path`` has the nodes of the shorter prefixes."""
        size = len(word[end - 1].encode())
        best = self._best[path[end - 1]] + size * self._byte
        tokens = self._tokens[path[end - 1]] + size
        for start in range(max(0, end - self._longest), end):
            score = self._scores.get(word[start:end])
            if score is not None:
                score += self._best[path[start]]
                n = self._tokens[path[start]] + 1
                if score > best or (score == best and n < tokens):
                    best, tokens = score, n
        self._best.append(best)
        self._tokens.append(tokens)


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and tokens of every text: ``id_col, n_words, n_tokens``, one row for each input row.

    Words are what stands between single spaces; each is counted with the space
    before it, the first one too, as SentencePiece does. No piece goes beyond a
    word, so the sum is that of the best segmentation of the whole text. A NULL
    or empty text has 0 of both. ``model`` is the path of a model file, see
    ``read_pieces``. Other columns are not read.
    """
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(read_pieces(model)))
    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = StructType([*docs.drop("__text").schema]).add("n_words", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = CountingTrie(scores.value)
        for batch in batches:
            step = max(1, batch.num_rows * CHUNK_BYTES // max(1, batch[1].nbytes))
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                texts = part[1].cast(pa.large_string())
                words = pc.split_pattern(texts.fill_null(""), " ")
                distinct = words.flatten().dictionary_encode()
                tokens = np.array([trie.count(SPACE + w) for w in distinct.dictionary.to_pylist()], np.int64)
                ends = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
                total = np.append(0, np.cumsum(tokens[distinct.indices.to_numpy(zero_copy_only=False)]))
                some = np.asarray(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False))
                counts = (np.where(some, np.diff(ends), 0), np.where(some, np.diff(total[ends]), 0))
                yield pa.RecordBatch.from_arrays([part[0], *map(pa.array, counts)], names=schema.names)

    return docs.mapInArrow(count, schema)
