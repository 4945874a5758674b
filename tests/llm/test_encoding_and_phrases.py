"""Byte pairs, aligned tokens and phrases against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from mapfold.llm.alignment import align_tokens
from mapfold.llm.byte_pairs import SPLIT, TreeCoder, decode_ids, encode_texts, read_ranks, tree_coder
from mapfold.llm.phrases import ROW_CODES, _encode, find_collocations

ODD = [None, "", " ", "  ", "a", "▁", "x▁ y", "<|endoftext|> <s>", "x" * 3000, "word " * 20_000, "same text", "same text"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = "aabeht  inorsé漢字😀\n\t'0129.,-_x　\x1cΣ"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names operators also give to their results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, pair long")


def test_byte_pair_ids_are_those_of_tiktoken(docs, texts):
    coder = tree_coder(read_ranks())
    pattern = SPLIT.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s")
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=coder._ranks, special_tokens={})
    ids = encode_texts(docs)
    assert {r.doc_id: r.ids for r in ids.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.bytes) for r in decode_ids(ids).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_joined_encodings_equal_the_encoding_of_the_whole():
    coder = tree_coder(read_ranks())
    rng = random.Random(2)
    for size in [*range(2, 40), 500, 5000]:
        data = "".join(rng.choices("aaabx=é", k=size)).encode()
        cut = rng.randint(1, len(data) - 1)
        assert coder.join(coder.encode_bytes(data[:cut]), coder.encode_bytes(data[cut:])) == coder._merge(data)


def _plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece_size(i):
        return 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())

    def groups(text):
        if not text or "▁" in text:
            return []
        sides = []
        for ids, size in ((first.encode(" " + text, add_special_tokens=False).ids, lambda i: len(first.id_to_token(i))), (second.encode(text), piece_size)):
            end, placed = 0, []
            for i in ids:
                end += size(i)
                placed.append((end, i))
            sides.append(placed)
        cuts = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
        assert cuts[-1] == len(text.encode()) + 1
        return [[[i for e, i in side if a < e <= b] for side in sides] for a, b in zip([0, *cuts], cuts)]

    found = list(map(groups, texts))
    counts = Counter()
    for own in found:
        counts.update({(a, b) for one, other in own for a in one for b in other})
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for own in found:
        links = [(a, b) for one, other in own for a in one for b in other]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        numbers = sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links)
        yield *numbers, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), written


@pytest.mark.parametrize("max_pairs", [1_000_000, 300, 0])
def test_aligned_tokens_are_those_that_end_together(docs, texts, max_pairs):
    some = docs.where("length(text) < 5000 or text is null")
    want = {i: w for i, w in enumerate(_plain_alignment([t if len(t or "") < 5000 else None for t in texts])) if len(texts[i] or "") < 5000}
    assert {r.doc_id: tuple(r)[1:] for r in align_tokens(some, max_pairs=max_pairs).collect()} == want


def test_alignment_of_no_rows_is_empty(docs):
    assert align_tokens(docs.limit(0)).count() == 0 == encode_texts(docs.limit(0)).count()


def _plain_collocations(rows, min_count, first):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p[1]) > 1}
    inner = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and frequent[lang, p[i:j]] == a}
    scored = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inner:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored[lang].append((-score, -a, " ".join(p).encode(), *cuts[k], n[lang]))
    return {(lang, i, p.decode(), -a, l, r, m, -s) for lang, own in scored.items() for i, (s, a, p, l, r, m) in enumerate(sorted(own)[:first], 1)}


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(4)
    parts = ["a", "B", "c", "é", "aa", " ", " ", " ", " ", ".", "\t", "\n"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choices(parts, k=rng.randint(0, 80)))) for _ in range(500)]
    rows += [("en", None), ("xx", ""), ("one", "so it is " * 20), ("one", "word " * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for first in (2000, 7):
        found = find_collocations(docs, min_count=5, first=first).collect()
        assert set(map(tuple, found)) == _plain_collocations(rows, 5, first) and len(found) > 20
    assert find_collocations(docs.limit(0)).count() == 0


def test_texts_are_stored_in_short_rows_of_whole_phrases(spark):
    text = "one two three. " * 20_000
    words = pa.table({"lang": ["en"] * 3, "word": ["one", "two", "three"]})
    rows = [r.codes for r in _encode(spark.createDataFrame([("en", text)], "lang string, text string"), words).collect()]
    assert max(map(len, rows)) < 2 * ROW_CODES
    assert all(r == [1, 2, 3, 0] * (len(r) // 4) for r in rows) and sum(map(len, rows)) == 80_000


def test_joining_encodings_looks_only_at_new_neighbors(monkeypatch):
    coder, seen = TreeCoder({bytes([b]): b for b in range(256)}), []
    window = coder._window
    monkeypatch.setattr(coder, "_window", lambda ids: seen.append(ids) or window(ids))
    assert coder.join((1, 2), (3, 4)) == (1, 2, 3, 4)
    assert seen == [(2, 3)]
