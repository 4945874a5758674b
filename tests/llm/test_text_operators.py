"""Text operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

import mapfold.llm.near_duplicates as near_duplicates_module
from mapfold.llm import nearest
from mapfold.llm.fingerprints import fingerprint_documents, likeness, winnow
from mapfold.llm.main_text import extract_main_text, main_text
from mapfold.llm.merge_dropout import decode_pieces, encode_with_dropout
from mapfold.llm.near_duplicates import near_duplicates
from mapfold.llm.nearest import nearest_neighbors
from mapfold.llm.packing import pack_documents
from mapfold.llm.personal_data import find_personal_data, redact
from mapfold.llm.pieces import SPACE, read_pieces
from mapfold.llm.token_counts import count_tokens, piece_scores
from mapfold.llm.toxicity import fit_toxicity, score_toxicity
from mapfold.llm.url_filter import judge_urls

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "word " * 30_000, "x" * 100_000, "é ▁ ß 漢字 \u0301 Σ 😀", "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with columns whose names operators also give to their results."""
    rows = [(i, t, "l", 1.0, "h") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double, spans string")


def test_urls_follow_the_longest_rule(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("block", "same.org"), ("allow", "same.org")]
    rng = random.Random(3)
    hosts = ["net", "a.net", "example.net", "x.example.net", "badexample.net", "example.com", "same.org", "org", "A.NET", ""]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/', '/en/x', '/de/?q=/en/', '#/en/'])}" for _ in range(200)]
    urls += [None, "", "example.net/en/", "x://y://net/"]

    def brute(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = []
        for verdict, rule in rules:
            h, slash, p = rule.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
                fits.append((len(rule), verdict == "block", rule, verdict))
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: brute(u) for i, u in enumerate(urls)}


def test_dropout_ids_decode_to_the_text(spark, odd):
    docs = odd.where("doc_id is not null")
    for dropout in (0.0, 0.3, 1.0):
        ids = encode_with_dropout(docs, dropout=dropout, seed=5)
        texts = {r.doc_id: r.text for r in decode_pieces(ids).collect()}
        assert texts == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    a, b = ({r.doc_id: r.ids for r in encode_with_dropout(docs, dropout=0.3, seed=s).collect()} for s in (1, 2))
    assert a != b
    assert encode_with_dropout(odd, dropout=0.3).count() == odd.count()


def test_a_repeated_word_is_cut_in_many_ways(spark):
    docs = spark.createDataFrame([(i, "international") for i in range(400)], "doc_id long, text string")
    assert encode_with_dropout(docs, dropout=0.5).select("ids").distinct().count() > 4


def test_without_dropout_ids_are_those_of_sentencepiece(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["the cat sat.", "  two  spaces ", "Über\n\nétage\t12,5 %", "zzzzzzzz", "漢字 😀"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.ids for r in encode_with_dropout(docs, dropout=0.0).collect()} == {i: model.encode(t) for i, t in enumerate(texts)}


def test_token_counts_are_those_of_the_best_segmentation(spark, odd):
    scores = piece_scores(read_pieces())
    unknown = min(scores.values()) - 1

    def brute(text):
        text = SPACE + text.replace(" ", SPACE)
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(best[end - 1][0] + size * unknown, -best[end - 1][1] - size)]
            options += [(best[s][0] + scores[text[s:end]], -best[s][1] - 1) for s in range(max(0, end - 20), end) if text[s:end] in scores]
            score, n = max(options)
            best.append((score, -n))
        return best[-1][1]

    texts = ["the cat sat on the mat", "a  b", "Über étage 漢字", "unbelievable!", " x "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == {i: brute(t) for i, t in enumerate(texts)}
    counts = {r.doc_id: r for r in count_tokens(odd).collect()}
    assert (counts[0].n_tokens, counts[1].n_words) == (0, 0) and counts[8].n_tokens == counts[9].n_tokens


def test_packing_keeps_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(odd.where("doc_id is not null"), size=64, windows=3).collect()
    for doc, own in groupby(sorted(pieces, key=lambda p: (p.doc_id, p.start)), lambda p: p.doc_id):
        ids = np.frombuffer(b"".join(p.ids for p in own), np.uint32).tolist()
        assert ids == [*tokenizer.encode(ODD_TEXTS[doc] or "", add_special_tokens=False).ids, 1]
    for _, held in groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for p in held:
            assert p.offset == end
            end += p.length
        assert 0 < end <= 64 and end & (end - 1) == 0
    assert {p.doc_id for p in pieces} == set(range(len(ODD_TEXTS)))


def test_personal_data_stands_where_plain_patterns_find_it(spark, odd):
    rng = random.Random(1)
    parts = ["a@b.com", "x.y+z@mail-1.example.org", "_q@c.de", "10.0.0.1", "1.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112",
             "+1 (454) 555-9913", "+12", "é", "😀", " ", " ", ".", "@", "-", "7"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(200)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]

    def brute(text):
        return sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s["rank"], s.end) for s in r.spans if s["rank"] < 4] for r in find_personal_data(docs).collect()}
    assert found == {i: brute(t) for i, t in enumerate(texts)}
    assert all(not r.spans for r in find_personal_data(odd).collect())


def test_bank_numbers_are_checked_and_redacted(spark):
    rows = [(1, "pay DE89 3704 0044 0532 0130 00 or a@b.org now"), (2, "not DE88 3704 0044 0532 0130 00"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n for r in find_personal_data(docs).select("doc_id", F.size("spans").alias("n")).collect()} == {1: 2, 2: 0, 3: 0}
    texts = {r.doc_id: r.text for r in docs.select("doc_id", redact(F.col("text")).alias("text")).collect()}
    assert texts == {1: "pay <IBAN> or <EMAIL> now", 2: rows[1][1], 3: None}


def test_disguised_words_are_scored_like_plain_ones(spark, odd):
    rng = random.Random(2)
    usual = ["river", "stone", "green", "table", "walk", "evening", "letter", "music", "idle", "stupor"]
    texts = [" ".join(rng.choices(usual, k=20)) + (" you idiot" if i % 5 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    new = ["what an 1d10t", "i d i o t", "idiooot!", "i.d.i.o.t", "a green river", None, ""]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(list(enumerate(new)), docs.schema), model).collect()}
    assert [scores[i] >= 0.5 for i in range(len(new))] == [True] * 4 + [False] * 3
    assert score_toxicity(odd, model).count() == odd.count()
    assert score_toxicity(docs, fit_toxicity(docs, labels.where("false"))).where("score > 0").count() == 0


def test_copies_of_a_toxic_text_do_not_make_its_usual_words_toxic(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["river", "stone", "green", "table", "walk", "evening"], k=20)) for _ in range(100)]
    copied = " ".join(str(i) + "th lantern harbour" for i in range(20))
    texts += [f"{copied} {i}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, int(i >= 100)) for i in range(120)], "doc_id long, toxic int"))
    new = spark.createDataFrame([(0, "a lantern by the harbour")], docs.schema)
    assert score_toxicity(new, model).first().score < 0.5


def test_neighbors_are_the_nearest_of_all_when_every_leaf_is_visited(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8)).astype(np.float32).astype(float).tolist()
    vectors[7] = vectors[40] = vectors[80] = vectors[20]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbors(table, F.col("vec_id") % 20 == 0, k=5, leaf_rows=40, visited=1.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = np.array(vectors) @ np.array(vectors).T
    want = {q: sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:5] for q in range(0, 300, 20)}
    assert got == want
    assert nearest_neighbors(table.where("false"), F.lit(True)).count() == 0


def test_neighbor_search_bounds_what_a_task_holds(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, size=(400, 6)).astype(float) + 0.5  # many equal products
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    scores = vectors @ vectors.T
    want = {(q, r, i, scores[q, i]) for q in range(0, 400, 5)
            for r, i in enumerate(sorted(set(range(400)) - {q}, key=lambda i: (-scores[q, i], i))[:5], 1)}
    best = nearest._best

    def watched(queries, items, ids, k):
        assert max(len(queries), len(items)) < 60
        return best(queries, items, ids, k)

    monkeypatch.setattr(nearest, "PART_ROWS", 30)
    monkeypatch.setattr(nearest, "_best", watched)
    found = nearest_neighbors(table, F.col("vec_id") % 5 == 0, k=5, leaf_rows=100, visited=1.0)
    assert set(map(tuple, found.collect())) == want


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies, lots of them.</div>
<div id="content" class="has-sidebar"><h1>Caf&eacute; &amp; bar</h1><p>First <b>bold</b>
  text<br>goes on<p>Second, with a <a href="/x">link</a> in it.</p><script>var t="</p>";</script><form>Name <input></form></div>
<aside>See also</aside><div class="comments"><p>Great article, thanks a lot for writing all of this!</p></div><footer>&copy; us</footer></body>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    text = "Café & bar\nFirst bold text goes on\nSecond, with a link in it."
    deep = "<div>" * 5000 + "deep text" + "</div>" * 5000
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text &am"), (5, "u", deep), (6, "u", "<"), (7, "u", "<p>cut <a href='")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == (text, len(text))
    assert [found[i][0] for i in range(2, 8)] == ["", "", "just text &am", "deep text", "<", "cut"]
    assert main_text(PAGE) == text


def test_near_duplicates_equal_an_exact_join(spark, odd):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = [str(rng.randrange(10**6)) for _ in range(rng.randrange(3, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    texts += texts[:20] + [None, "", " ", "One two", "one  TWO"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    copies = {r.doc_id: r.kept for r in near_duplicates(odd).collect()}
    assert not copies[9] and sum(copies.values()) == len(copies) - 1
    assert near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("strangers", [1024, 40])
def test_near_copies_that_meet_only_in_long_lists_are_linked(spark, monkeypatch, strangers):
    monkeypatch.setattr(near_duplicates_module, "STRANGERS", strangers)
    rng = random.Random(6)
    words = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    passage, texts = words(170), []
    for _ in range(60):
        common = words(10)
        texts += [" ".join(passage + common + words(18)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_groups_that_meet_in_one_list_take_no_jobs_of_their_own(spark, monkeypatch):
    merges, merge = [], near_duplicates_module.merge_components
    monkeypatch.setattr(near_duplicates_module, "merge_components", lambda *args: merges.append(1) or merge(*args))
    rng = random.Random(6)
    words = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    passage, texts = words(170), []
    for _ in range(100):
        common = words(4)
        texts += [" ".join(passage + common + words(18)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates(docs).count() == len(texts)
    assert len(merges) == 3


def test_shared_passages_share_fingerprints(spark, odd):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = " ".join(word() for _ in range(8))
    rows = [(i, " ".join([*(word() for _ in range(20)), passage, *(word() for _ in range(15))])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert all(set(found[0].hashes) & set(f.hashes) for f in found.values())
    assert all(b - a <= 4 for f in found.values() for a, b in zip(f.places, f.places[1:]))
    odd_found = {r.doc_id: r.hashes for r in fingerprint_documents(odd).collect()}
    assert odd_found[0] == odd_found[2] == [] and odd_found[8] == odd_found[9] != []
    same = docs.select(likeness(winnow(F.col("text")), winnow(F.concat("text", F.lit(" ")))).alias("x")).distinct().collect()
    assert [r.x for r in same] == [1.0]


def test_operators_take_empty_tables(spark, odd):
    none = odd.where("false")
    for result in (encode_with_dropout(none), count_tokens(none), pack_documents(none), find_personal_data(none), fingerprint_documents(none)):
        assert result.count() == 0
