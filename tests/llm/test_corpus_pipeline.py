"""Stages of the corpus pipeline on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river stone cloud garden window letter market silver winter summer paper music".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which every tenth insults, with NULL, empty, very long and repeated texts, and their labels."""
    rng = random.Random(8)
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(WORDS, k=40))
        rows.append((i, text + (" you stupid idiot" if i % 10 == 0 else ""), "en", "web", len(text)))
    long = " ".join(f"{w}{i}" for i in range(20_000) for w in ("calm",))
    same = "these very words stand in two documents that say the same thing twice"
    private = "write to jane@example.org or call the number on the door of the house"
    rows += [(300 + i, t, "en", None, 0) for i, t in enumerate([None, "", long, same, same, private])]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_drop_and_change_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}

    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.schema == docs.schema
    kept = {r.doc_id: r for r in clean.collect()}
    assert set(kept) == {i for i in before if i >= 300 or i % 10} and all(kept[i] == before[i] for i in kept)

    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    left = {r.doc_id for r in single.collect()}
    assert left == set(kept) - {304}

    private = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, single, folder).collect()}
    assert set(private) == left and "jane@example.org" not in private[305].text
    assert private[305].n_chars == len(private[305].text) and private[302].text == before[302].text
    assert private[300].text is None


def test_the_whole_pipeline_packs_every_document_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {i for i in range(306) if (i >= 300 or i % 10) and i != 304}


def test_spaced_out_words_are_found_beside_other_letters(spark, folder):
    from mapfold.llm.toxicity import fit_toxicity, score_toxicity

    model = fit_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    texts = ["i d i o t", "x i d i o t", "what a i d i o t !", "a b c d e f", "river stone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.score >= 0.5 for r in score_toxicity(docs, model).orderBy("doc_id").collect()] == [True, True, True, False, False]
