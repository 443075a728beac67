"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before
it kept. ``folder`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import tokenizer_folder
from tabforge.llm.exact_dedup import exact_duplicates
from tabforge.llm.near_dedup import near_duplicate_classes
from tabforge.llm.packing import pack
from tabforge.llm.secrets import redact_secrets
from tabforge.llm.toxicity import score_toxicity
from tabforge.sources.tables import read_table
from tabforge.workspace import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"])
    return score_toxicity(docs, labels).filter("NOT toxic").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    told = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    kept = (exact_duplicates(told, carry=("_digest",)).filter("kept")
            .select(F.col("doc_id").alias("_id"), F.col("_digest").alias("_kept")))
    same = told.doc_id.eqNullSafe(kept["_id"]) & (told["_digest"] == kept["_kept"])
    # Rows that repeat both id and text all meet the one that stays; one of them is enough.
    return told.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    kept = near_duplicate_classes(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_md5").alias("_kept"))
    digest = F.md5(F.coalesce(docs.text, F.lit("")).cast("binary"))
    return docs.join(kept, docs.doc_id.eqNullSafe(kept["_id"]) & (digest == kept["_kept"]), "left_semi")


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return pack(docs, f"{tokenizer_folder()}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
