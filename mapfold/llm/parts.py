"""Texts cut at single spaces into parts that a tokenizer encodes on their own, so each distinct part is encoded once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose distinct parts are looked up together; longer texts are taken alone.
CHUNK_BYTES = 6_000_000

#: First bytes of characters that are surely no white space.
_INK = np.arange(256) > 32
_INK[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def chunks(batch: pa.RecordBatch, column: int = 1, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``size`` bytes; a longer text is a slice of its own."""
    sizes = _offsets(batch[column])
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(sizes, sizes[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def _offsets(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.large_binary())
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each text starts; NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = _offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Strings that stand one after the other in ``data``."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def cut_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(distinct, codes, bounds)``: part ``i`` is ``distinct[codes[i]]``, text ``t`` has the parts from ``bounds[t]`` on.

    A part begins at a space that stands between two characters other than
    white space. No token of the vocabularies used here goes beyond such a space.
    """
    data, bounds = utf8(texts)
    first = np.zeros(len(data), bool)
    space = data == 32
    first[1:-1] = space[1:-1] & ~space[:-2] & _INK[data[2:]]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    parts = strings(data, np.append(starts, len(data))).dictionary_encode()
    return parts.dictionary, parts.indices.to_numpy(), np.searchsorted(starts, bounds)
