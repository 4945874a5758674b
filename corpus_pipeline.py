"""From raw documents to packed training sequences.

Documents pass through the stages in order. Every stage is written as Parquet
and read again by the next, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfold.llm.near_duplicates import near_duplicates
from mapfold.llm.packing import pack_documents
from mapfold.llm.personal_data import redact
from mapfold.llm.toxicity import drop_toxic_texts, fit_toxicity
from mapfold.session import scratch_path

#: Documents that score at least this are rejected.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents, by a model learned from the table ``labels``; all others stay as they are."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return drop_toxic_texts(docs, model, TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id.

    Rows without an id stay, and so do rows that repeat an id, which are one document.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text by its kind, and count the characters anew."""
    return docs.withColumn("text", redact(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; stages are kept in the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = scratch_path(spark, "corpus")
    for n, (name, stage) in enumerate(STAGES, 1):
        path = f"{target}/{n}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
