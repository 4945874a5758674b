"""Text operators over the ``documents``, ``pages`` and ``embeddings`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfold.llm import (
    alignment,
    byte_pairs,
    main_text,
    merge_dropout,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    phrases,
    token_counts,
    toxicity,
    url_filter,
)

#: Domains whose pages are kept or left out: (verdict, host and path).
URL_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Say for every page whether its URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def dropout_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with merge dropout, and give the digest of what the ids decode to."""
    ids = merge_dropout.encode_with_dropout(table(spark, folder, "documents"))
    digest = merge_dropout.decode_pieces(ids.select("*", F.struct("doc_id", "ids").alias("row")), id_col="row")
    return digest.select("row.*", F.size("row.ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; the ids of each piece are given as a checksum."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document, with counts of the four basic kinds and a digest of where they stand."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    where = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    basic = F.filter("spans", lambda s: s["rank"] < 4)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(where(basic), 256).alias("base_sha256"),
        where(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s.score).alias("scores"),
    )


def _fold(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model that has not seen the labels of a fifth of the documents."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(_fold() != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest_neighbors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with near-equal texts, by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=4)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every document; the groups are given as a digest."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.align_tokens(table(spark, folder, "documents")).select("*", digest.alias("groups_sha256")).drop("groups")


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte pairs and decode the ids again; both are given as digests."""
    ids = byte_pairs.encode_texts(table(spark, folder, "documents"))
    written = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    row = F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), written.alias("ids_sha256"))
    decoded = byte_pairs.decode_ids(ids.select(row.alias("row"), "ids"), id_col="row")
    return decoded.select("row.*", F.sha2("bytes", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language of the documents."""
    return phrases.find_collocations(table(spark, folder, "documents"))
