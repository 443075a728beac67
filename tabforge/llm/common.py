"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table
from tabforge.workspace import checkpoint_root, fresh_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table; a null text is an empty one."""
    return whole_texts(read_table(spark, folder, "documents", ["doc_id", "text"]))


def whole_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the shared checkpoint folder, with no lineage.

    Values that a second evaluation could change (generated ids) stay fixed, and
    a lost executor costs only a read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Tables written to the shared folder while a job runs, and removed after it.

    ``with Scratch(spark) as scratch`` removes all that ``scratch.keep`` wrote, so what
    the job returns must not read them.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.number = spark, fresh_path(spark, "scratch"), 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` as a written table, computed once and without lineage."""
        self.number += 1
        return written(df, f"{self.root}/{self.number}")

    def __exit__(self, *failure) -> None:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` read back from a new Parquet table at ``path``."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_folder() -> str:
    """The folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]
