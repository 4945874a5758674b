"""Phrases whose words stand together far more often than by chance.

Only phrases made of frequent shorter phrases can be frequent. So candidates grow by one
word a round. A double-array trie of them goes to all tasks, which follow it from all places
of their texts at once and count where each place ends up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapfold.llm.parts import chunks, strings, utf8
from mapfold.session import scratch_path

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Characters that end a piece of text: no phrase goes beyond them.
_BREAK = np.isin(_LOWER, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
#: Codes of words in a row of the stored texts, or some more. Spark and Python hold thousands of rows at once.
ROW_CODES = 500

#: Rows of codes that are counted together.
COUNTED_ROWS = 2000

_GAP = _BREAK | np.isin(_LOWER, np.frombuffer(b" \t", np.uint8))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``(distinct, codes, pieces, rows)``: word ``i`` is ``distinct[codes[i]]`` in a piece of a row's text; A-Z are lower-cased."""
    data, bounds = utf8(texts)
    data = _LOWER[data]
    inside = ~_GAP[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.append(True, ~inside[:-1])[: len(data)]))
    ends = np.flatnonzero(inside & (border[1:] | np.append(~inside[1:], True)[: len(data)])) + 1
    rows = np.searchsorted(bounds, starts, "right") - 1
    both = strings(data, np.column_stack([starts, ends]).ravel() if len(starts) else np.zeros(1, np.int64)).dictionary_encode()
    return both.dictionary, both.indices.to_numpy()[::2], np.cumsum(_BREAK[data])[starts] + rows, rows


class DoubleArrayTrie:
    """Phrases of word codes from 1 on; the state of a phrase of one word is its code, and state 0 is none.

    The child of a state ``s`` by the code ``c`` is ``base[s] + c``, if ``owner`` says that this slot is a child of ``s``.
    """

    def __init__(self, n_words: int) -> None:
        self.base = np.zeros(n_words + 1, np.int32)
        self.owner = np.zeros(n_words + 1, np.int32)
        self._n_words, self._used = n_words, n_words + 1
        self._rng = np.random.default_rng(0)

    def extend(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give states that have no children yet theirs; returns the new states."""
        self._used += len(codes)
        self._grow(2 * self._used + 2 * self._n_words + 1024)
        order = np.lexsort((codes, parents))
        heads = np.flatnonzero(np.diff(parents[order], prepend=-1))
        sizes = np.diff(np.append(heads, len(order)))
        states = np.empty(len(codes), np.int64)
        for k in np.argsort(-sizes, kind="stable"):  # large families first, while there is room
            own = order[heads[k] : heads[k] + sizes[k]]
            parent = parents[own[0]]
            self.base[parent] = base = self._room(codes[own])
            states[own] = base + codes[own]
            self.owner[states[own]] = parent
        return states

    def _grow(self, size: int) -> None:
        more = max(0, size - len(self.owner))
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.owner = np.append(self.owner, np.full(more, -1, np.int32))

    def _room(self, codes: np.ndarray) -> int:
        """A base at which the slots of all codes are free."""
        tries = 0
        while True:
            # No code may lead beyond the last slot.
            start = int(self._rng.integers(0, len(self.owner) - self._n_words - 64))
            taken = (self.owner[np.arange(start, start + 64)[:, None] + codes] >= 0).any(axis=1)
            if not taken.all():
                return start + int(np.argmin(taken))
            tries += 1
            if tries % 50 == 0:
                self._grow(len(self.owner) * 5 // 4)

    def follow(self, codes: np.ndarray, n_words: int) -> np.ndarray:
        """The state that the phrase of ``n_words`` words from each place on leads to."""
        states = codes
        for i in range(1, n_words):
            states = states[: max(0, len(codes) - i)]
            slots = self.base[states] + codes[i:]
            states = np.where((states > 0) & (self.owner[slots] == states), slots, 0)
        return states


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n``; the number of all words of a language has the word NULL."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                distinct, codes, _, row = split_words(rows[1])
                langs = rows[0].dictionary_encode()
                lang = langs.indices.to_numpy()[row].astype(np.int64)
                keys, n = np.unique(lang << 32 | codes, return_counts=True)
                total = np.bincount(lang, minlength=len(langs.dictionary))
                words = distinct.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.string())
                of = np.append(keys >> 32, np.arange(len(total)))
                columns = [langs.dictionary.take(pa.array(of)), pa.concat_arrays([words, pa.nulls(len(total), pa.string())]), pa.array(np.append(n, total))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, words: pa.Table) -> DataFrame:
    """``codes``: the texts as codes of frequent words, with 0 for other words and wherever phrases end, also at the end of each row."""
    known = docs.sparkSession.sparkContext.broadcast(words.select(["lang", "word"]).combine_chunks())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang = {}
        langs = known.value["lang"].combine_chunks().dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(langs.indices.to_numpy() == i)
            by_lang[lang] = known.value["word"].take(pa.array(own)).combine_chunks().cast(pa.large_string()), np.append(own + 1, 0)
        for batch in batches:
            for rows in chunks(batch):
                distinct, codes, pieces, row = split_words(rows[1])
                langs = rows[0].dictionary_encode()
                lang = langs.indices.to_numpy()[row]
                found = np.zeros(len(codes), np.int64)
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    if name in by_lang:
                        frequent, numbers = by_lang[name]
                        at = pc.index_in(distinct, value_set=frequent).fill_null(-1).to_numpy()
                        mine = lang == i
                        found[mine] = numbers[at[codes[mine]]]
                found = np.insert(found, np.flatnonzero(np.diff(pieces)) + 1, 0)
                found = np.append(found[(found > 0) | np.append(True, found[:-1] > 0)[: len(found)]], 0).astype(np.int32)
                ends = np.flatnonzero(found == 0) + 1
                ends = ends[np.append(np.diff(ends // ROW_CODES) > 0, True)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found))], names=["codes"])

    return docs.mapInArrow(encode, "codes array<int>")


def _count_states(corpus: DataFrame, trie: DoubleArrayTrie, n_words: int, longer: bool) -> DataFrame:
    """``state, word, n``: how often phrases of ``n_words`` words lead to each state, with the word 0.

    If ``longer``, other rows propose phrases of one word more: a state and the next word,
    where the phrase that begins one word later is frequent as well.
    """
    known = corpus.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, COUNTED_ROWS):
                codes = batch[0].slice(start, COUNTED_ROWS).flatten().to_numpy()
                states = known.value.follow(codes, n_words)
                times = np.bincount(states, minlength=1)
                times[0] = 0
                own = np.flatnonzero(times)
                keys, n = own << 32, times[own]
                if longer:
                    going = states[:-1][: len(codes) - n_words]
                    good = (going > 0) & (states[1:] > 0)
                    more, n_more = np.unique(going[good].astype(np.int64) << 32 | codes[n_words:][good], return_counts=True)
                    keys, n = np.append(keys, more), np.append(n, n_more)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    counts = corpus.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.select(F.shiftright("key", 32).alias("state"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("word"), "n")


def count_phrases(docs: DataFrame, min_count: int, max_words: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of at most ``max_words`` words that a language has ``min_count`` times: ``lang, phrase, n_words, f``; and ``lang, n``.

    At most ``max_words / min_count`` of the number of all words can be such phrases. They pass through Spark's
    driver and are broadcast, so ``min_count`` must grow with the texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    found = _count_words(docs).where((F.col("n") >= min_count) | F.col("word").isNull()).toArrow()
    totals = found.filter(pc.is_null(found["word"])).select(["lang", "n"])
    words = found.filter(pc.is_valid(found["word"]))
    path = scratch_path(spark, "word_codes")
    _encode(docs, words).write.parquet(path)
    corpus = spark.read.parquet(path)

    trie = DoubleArrayTrie(len(words))
    names = np.append("", words["word"].to_numpy()).astype(object)
    langs = np.append("", words["lang"].to_numpy()).astype(object)
    levels = [pd.DataFrame({"lang": langs[1:], "phrase": names[1:], "n_words": 1, "f": words["n"].to_numpy()}, index=np.arange(1, len(names)))]
    for n_words in range(1, max_words + 1):
        counts = _count_states(corpus, trie, n_words, n_words < max_words).where(F.col("n") >= min_count).toArrow()
        state, word, n = (counts[c].to_numpy() for c in ("state", "word", "n"))
        levels[-1]["f"] = pd.Series(n[word == 0], state[word == 0])
        state, word = state[word > 0], word[word > 0]
        if not len(state):
            break
        longer = levels[-1].loc[state]
        phrases = longer["phrase"].to_numpy() + " " + names[word]
        index = trie.extend(state, word)
        levels.append(pd.DataFrame({"lang": longer["lang"].to_numpy(), "phrase": phrases, "n_words": n_words + 1, "f": 0}, index=index))
    phrases = pa.Table.from_pandas(pd.concat(levels), preserve_index=False, schema=pa.schema({"lang": pa.string(), "phrase": pa.string(), "n_words": pa.int32(), "f": pa.int64()}))
    return spark.createDataFrame(phrases), spark.createDataFrame(totals)


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    first: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``first`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what stands between spaces and tabs, with A-Z lower-cased; phrases of 2 to ``max_words`` words don't go beyond
    ``.,;:!?`` and line ends. ``a`` is how often the phrase occurs, ``n`` the number of all
    words. A phrase is cut in two where its parts, which occur ``l`` and ``r`` times, explain it best:
    ``score`` is the least of ``floor(1000 * a * n / (l * r))``. Phrases that only occur within a longer one are left out.

    NULL as language is ``und``; NULL and empty texts have no words. Repeated rows count each. Other columns are not read.
    """
    phrases, totals = count_phrases(docs, min_count, max_words, lang_col, text_col)
    longer = phrases.where("n_words > 1")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda side, count: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = F.expr("(1000 * cast(f as decimal(18,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(exact.alias("score"), "k", F.col("f").alias("a"), "l", "r", "n")).alias("best"))

    words = F.split("phrase", " ")
    inner = phrases.where("n_words > 2").select("lang", "f", "n_words", words.alias("words"))
    inner = inner.select("*", F.explode(F.expr("sequence(2, n_words - 1)")).alias("size"))
    inner = inner.select("*", F.explode(F.expr("sequence(1, n_words - size + 1)")).alias("start"))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("f").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("within is null or within < best.a")

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")
