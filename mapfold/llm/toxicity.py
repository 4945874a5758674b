"""Toxicity of texts, scored after undoing the disguise of their words.

Writers hide a word by look-alike characters (``1d10t``), by spaces or marks
between its letters (``i d i o t``) and by repeating them (``idiooot``). Each such
string is a noisy form of a word: its characters span a lattice of letters they
may stand for, and the likeliest path under a language model of characters is
the restored word. Words and beginnings of words that labelled toxic texts use
and others do not then decide the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mapfold.llm.near_duplicates import COORDINATES, signature
from mapfold.llm.parts import chunks
from mapfold.llm.shingles import shingle_sets

#: Letters that a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
#: Marks put between or in place of letters; they may stand for any vowel or for nothing.
MARKS = frozenset("*._-~^'`·•#%&=/\\:;,")
VOWELS = "aeiou"
#: Letters of a word that is written with spaces between them, at least and at most.
LEAST_SPACED, MOST_SPACED = 4, 16

#: Letters of the language model: 1 to 63 for those of Latin-1, 0 for all that is no letter.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_CODE = np.zeros(256, np.int64)
for _i, _c in enumerate(LETTERS, 1):
    _CODE[ord(_c)] = min(_i, 63)
BASE = 64

#: What is cut off around a string; look-alikes only behind it, where punctuation stands.
BEFORE = "".join(MARKS) + "\"?[]{}<>«»¿“”„’"
BEHIND = BEFORE + "!()|+$€£¡"
PLAIN = re.compile(r"[^\W\d_]+")
TRIPLE = re.compile(r"(.)\1\1")

#: Texts of usual toxicity that are added to those in which a word was seen, so that a few by chance prove nothing.
USUAL_TEXTS = 8

#: Texts that have this many of their signatures' coordinates in common are copies of each other.
COPY_MATCHES = COORDINATES // 4

#: Lengths of the beginnings of words that are looked at, besides whole words.
STEMS = (5, 6, 7)


def _codes(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def _trigrams(codes: list[np.ndarray]) -> np.ndarray:
    """How often each three letters follow each other."""
    c = np.concatenate([np.zeros(2, np.int64), *codes])
    return np.bincount((c[:-2] * BASE + c[1:-1]) * BASE + c[2:], minlength=BASE**3)


class LetterModel:
    """Trigrams of letters: those of all texts mixed in equal parts with those of words that disguise is worth for."""

    def __init__(self, counts: dict[int, int], words: Iterable[tuple[str, int]]) -> None:
        general = np.zeros(BASE**3)
        general[list(counts)] = list(counts.values())
        special = np.zeros(BASE**3)
        for word, n in words:
            c = _codes(f"  {word} ")
            np.add.at(special, (c[:-2] * BASE + c[1:-1]) * BASE + c[2:], n)
        parts = []
        for found in (general, special):
            rows = found.reshape(BASE * BASE, BASE)
            parts.append((rows + 0.01) / (rows.sum(1, keepdims=True) + 0.01 * BASE))
        self.costs = -np.log((parts[0] + parts[1]) / 2).ravel()

    def restore(self, string: str) -> str:
        """The likeliest word that ``string`` may stand for: the cheapest path through its lattice."""
        costs = self.costs
        best: dict[int, tuple[float, str]] = {0: (0.0, "")}  # last two letters: cost, word
        i = 0
        while i < len(string):
            c, j = string[i], i + 1
            while j < len(string) and string[j] == c:
                j += 1
            if c in MARKS:
                options = [("", 1.0), *((v, 2.0) for v in VOWELS)] if 0 < i and j < len(string) else [("", 0.0)]
            else:
                letters = LOOKALIKES.get(c, "") or c
                options = [(x, 0.0) for x in letters] + ([(2 * x, 0.0) for x in letters] if j - i > 1 else [])
            found: dict[int, tuple[float, str]] = {}
            for state, (cost, word) in best.items():
                for letters, price in options:
                    at, total = state, cost + price
                    for x in letters:
                        code = int(_CODE[ord(x)]) if ord(x) < 256 else 0
                        total += costs[at * BASE + code]
                        at = at % BASE * BASE + code
                    if at not in found or total < found[at][0]:
                        found[at] = (total, word + letters)
            best, i = found, j
        return min(((cost + costs[state * BASE], word) for state, (cost, word) in best.items()))[1]


def _is_disguised(string: str) -> bool:
    return bool(string) and (not string.isalpha() or TRIPLE.search(string) is not None) and any(map(str.isalpha, string))


def _features(word: str) -> list[str]:
    return [f"{word} ", *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """``weights``: for a word (with a space after it) or a beginning, the share of toxic texts among those that have it."""

    weights: dict[str, float]
    letters: LetterModel
    base: float

    def word_score(self, string: str) -> float:
        """Score of a string without spaces; its plain and its restored form both count."""
        string = string.lower().lstrip(BEFORE).rstrip(BEHIND) if not string.isalpha() else string.lower()
        words = PLAIN.findall(string)
        if _is_disguised(string):
            words.append(self.letters.restore(string))
        return max((self.weights.get(f, 0.0) for w in words for f in _features(w)), default=0.0)


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Strings between white space of all texts, and where each text's begin."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.asarray(words.offsets, np.int64)
    return words.flatten().dictionary_encode(), offsets - offsets[0]


def _runs_of_letters(lengths: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, first, end) of every run of one-letter words that is long enough for a spaced-out word within a text."""
    single = np.flatnonzero(lengths == 1)
    if not len(single):
        return
    text = np.searchsorted(bounds, single, "right") - 1
    cut = np.flatnonzero((np.diff(single) != 1) | (np.diff(text) != 0)) + 1
    for run in np.split(np.arange(len(single)), cut):
        if len(run) >= LEAST_SPACED:
            yield int(text[run[0]]), int(single[run[0]]), int(single[run[-1]]) + 1


def _without_copies(signed: Iterable[tuple[int, list[int] | None]]) -> list[int]:
    """One id of each group of near-copies, from ids and the coordinates of their texts' signatures."""
    heads: dict[tuple[int, int], int] = {}
    kept = []
    for key, coordinates in signed:
        places = list(enumerate(coordinates or ()))
        met = Counter(heads[p] for p in places if p in heads)
        if not met or max(met.values()) < COPY_MATCHES:
            kept.append(key)
            for p in places:
                heads.setdefault(p, key)
    return kept


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_words: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from labelled texts which words are toxic, and from all texts which letters follow each other.

    ``labels`` has ``id_col`` and ``label_col`` (1 is toxic); rows without a label are not
    used. At most ``max_rows`` of them, picked by a hash of the id, are learned from, and the
    ``max_words`` most frequent toxic words and beginnings are kept. Near-copies count
    as one text, so that a text that was copied often does not make its usual words toxic. Without
    labels every text gets the score 0.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where("toxic in (0, 1) and id is not null")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signature(s)[0] if len(s) else None for s in shingle_sets(batch[1], 3)]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.list_(pa.int64()))], names=["id", "coordinates"])

    # at most max_rows signatures of a few numbers each
    signed = rows.select(F.col("id").cast("long"), "text").mapInArrow(sign, "id long, coordinates array<long>").collect()
    single = docs.sparkSession.createDataFrame([(i,) for i in sorted(set(_without_copies(sorted(signed, key=lambda r: r.id))))], "id long")
    rows = rows.join(F.broadcast(single), "id", "left_semi").select("toxic", "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = set(PLAIN.findall((text or "").lower()))
                found[toxic].update({f for w in words for f in _features(w)})
                found[toxic][""] += 1
        names = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[w] for w in names], pa.int64()) for c in found)], names=["word", "clean", "toxic"]
        )

    counts = rows.mapInArrow(count_words, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    kept = (
        counts.where("word = '' or (toxic >= 4 and toxic > clean)")
        .orderBy(F.col("word") != "", F.desc("toxic"), "word")
        .limit(max_words + 1)
        .collect()
    )
    total = next(((r.clean, r.toxic) for r in kept if r.word == ""), (0, 0))
    base = total[1] / max(1, sum(total))
    weights = {r.word: (r.toxic + USUAL_TEXTS * base) / (r.toxic + r.clean + USUAL_TEXTS) for r in kept if r.word}

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, size = np.zeros(BASE**3, np.int64), [], 0
        for batch in batches:
            for text in batch[0]:
                if text.is_valid:
                    c = _codes(f"  {text.as_py().lower()} ")
                    held.append(c)
                    size += len(c)
                    if size > 1 << 20:
                        found += _trigrams(held)
                        held, size = [], 0
        found += _trigrams(held)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["letters", "n"])

    letters = texts.select("text").mapInArrow(count_letters, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    words = [(w.strip(), round(100 * p)) for w, p in weights.items() if w.endswith(" ")]
    return ToxicityModel(weights, LetterModel({r.letters: r.n for r in letters.collect()}, words), base)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every text from 0 to 1: ``id_col, score``, one row for each input row.

    The score is that of the text's most toxic word. A NULL or empty text, and one
    without a word that the model knows, has the score 0. Other columns are not read.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    return _scored(docs, model, 1, StructType([docs.schema[0]]).add("score", "double"), lambda rows: [rows[0]])


def drop_toxic_texts(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose texts score less than ``limit``, unchanged; see ``score_toxicity`` for NULL and empty texts."""
    schema = StructType([*docs.schema]).add("__toxicity", "double")
    scored = _scored(docs, model, docs.columns.index(text_col), schema, lambda rows: rows.columns)
    return scored.where(F.col("__toxicity") < limit).drop("__toxicity")


def _scored(docs: DataFrame, model: ToxicityModel, text: int, schema: StructType, keep: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """The columns that ``keep`` takes of each batch, and the scores of its texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for rows in chunks(batch, text):
                if len(known) > 300_000:
                    known.clear()
                scores = _batch_scores(rows[text], shared.value, known)
                yield pa.RecordBatch.from_arrays([*keep(rows), pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema)


def _batch_scores(texts: pa.Array, model: ToxicityModel, known: dict[str, float]) -> np.ndarray:
    """Scores of some texts; ``known`` are those of single strings."""
    strings, bounds = _split(texts)
    names = strings.dictionary.to_pylist()
    for s in names:
        if s not in known:
            known[s] = model.word_score(s)
    codes = strings.indices.to_numpy(zero_copy_only=False)
    scores = np.zeros(len(texts))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        scores[filled] = np.maximum.reduceat(np.array([known[s] for s in names])[codes], bounds[filled])
    for text, a, b in _runs_of_letters(np.array([len(s) for s in names], np.int64)[codes], bounds):
        letters = "".join(names[c] for c in codes[a:b])
        # Other single letters may stand beside a spaced-out word, so every cut of the run is tried.
        for i in range(len(letters) - LEAST_SPACED + 1):
            for j in range(i + LEAST_SPACED, min(i + MOST_SPACED, len(letters)) + 1):
                word = letters[i:j]
                if word not in known:
                    known[word] = model.word_score(word)
                scores[text] = max(scores[text], known[word])
    return scores
