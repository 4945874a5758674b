"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapfold.llm.word_tokens import WordTokenizer, read_vocabulary

#: Bytes of text that are tokenized at a time; a longer text is taken alone.
CHUNK_BYTES = 6_000_000


class WindowPacker:
    """Places pieces of documents in a fixed number of open windows.

    A piece goes where it leaves the least room. If it fits nowhere, the
    fullest window is filled with its head and leaves, full; the rest opens a
    new window. So a window leaves only when it is full, and no more than
    ``windows`` are ever held.
    """

    def __init__(self, size: int, windows: int) -> None:
        self.size, self.windows = size, windows
        self.open: list[tuple[int, list]] = []  # room left, pieces

    def add(self, piece: tuple, length: int, cut) -> Iterator[list]:
        """Take in one piece; yields the windows that it filled. ``cut(piece, a, b)`` is the part of it from a to b."""
        start = 0
        while length - start >= self.size:
            yield [cut(piece, start, start + self.size)]
            start += self.size
        if start == length:
            return
        need = length - start
        fits = [i for i, (room, _) in enumerate(self.open) if room >= need]
        if fits:
            i = min(fits, key=lambda i: self.open[i][0])
        elif len(self.open) < self.windows:
            i = len(self.open)
            self.open.append((self.size, []))
        else:
            i = min(range(len(self.open)), key=lambda i: self.open[i][0])
            room, held = self.open[i]
            yield [*held, cut(piece, start, start + room)]
            start += room
            self.open[i] = (self.size, [])
        room, held = self.open[i]
        held.append(cut(piece, start, length))
        self.open[i] = (room - (length - start), held)
        if self.open[i][0] == 0:
            yield self.open.pop(i)[1]

    def finish(self, length_of, cut) -> Iterator[list]:
        """Merge what the open windows hold into full ones; the last ids go to windows of a power of two each, so none is padded."""
        pieces = [p for _, held in sorted(self.open, key=lambda w: w[0]) for p in held]
        self.open = []
        left = sum(map(length_of, pieces))
        room, held = 0, []
        for piece in pieces:
            start, length = 0, length_of(piece)
            while start < length:
                if room == 0:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                take = min(room, length - start)
                held.append(cut(piece, start, start + take))
                start, room, left = start + take, room - take, left - take
                if room == 0:
                    yield held
                    held = []


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    size: int = 2048,
    end_id: int = 1,
    windows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every document and pack all ids into sequences of at most ``size`` ids.

    ``vocabulary`` is the path of a tokenizer file, see ``read_vocabulary``. Each
    document's ids end with ``end_id``; a NULL or empty text has that id alone.
    Returns one row for each piece of a document:

    * ``id_col``, ``start`` (the document's ids before the piece), ``length``, ``doc_tokens`` (ids of the document)
    * ``ids``: the piece's ids as little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` reads them
    * ``sequence_id`` and ``offset``, the piece's place in its sequence, without gaps from 0

    Each partition is packed by itself and holds ``windows`` open sequences. All
    its sequences are full but for at most eleven at its end, whose lengths are
    powers of two. Repeated rows are packed as often as they occur; other
    columns are not read.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"size is {size}, not a power of two")
    words = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    id_type = docs.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    names = [id_col, "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]

    def cut(piece: tuple, a: int, b: int) -> tuple:
        doc, start, total, ids = piece
        return doc, start + a, total, ids[4 * a : 4 * b]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(words.value)
        packer = WindowPacker(size, windows)
        next_id = TaskContext.get().partitionId() << 33
        kind = None

        def table(sequences: list[list]) -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for pieces in sequences:
                at = 0
                for doc, start, total, ids in pieces:
                    rows.append((doc, start, len(ids) // 4, total, ids, next_id, at))
                    at += len(ids) // 4
                next_id += 1
            kinds = [kind, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            kind = batch.schema[0].type
            ids, texts = batch[0].to_pylist(), batch[1]
            for a, b in _runs(texts):
                tokens, bounds = tokenizer.encode([t or "" for t in texts[a:b].to_pylist()], end_id)
                full = []
                for i in range(b - a):
                    own = tokens[bounds[i] : bounds[i + 1]]
                    full += packer.add((ids[a + i], 0, len(own), own.tobytes()), len(own), cut)
                if full:
                    yield table(full)
        if rest := list(packer.finish(lambda p: len(p[3]) // 4, cut)):
            yield table(rest)

    return docs.mapInArrow(pack, schema)


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that hold about CHUNK_BYTES bytes together."""
    start = held = 0
    for i, t in enumerate(texts):
        n = t.as_buffer().size if t.is_valid else 0
        if held and held + n > CHUNK_BYTES:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)


_known: dict[int, WordTokenizer] = {}


def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for each worker process, whose known words later tasks use again."""
    key = hash(vocabulary)
    if key not in _known:
        _known.clear()
        _known[key] = WordTokenizer(vocabulary)
    return _known[key]
