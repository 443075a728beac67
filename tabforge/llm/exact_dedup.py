"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Texts are split into groups by their first bytes, each group again by the bytes
that follow, and so on. A text leaves as soon as it is alone in its group or has
ended; texts that end in one group are equal. Every comparison is of the bytes
themselves, so no digest decides equality. The byte runs grow from round to
round, which keeps the number of rounds at a handful for texts of any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import documents, settled

#: Bytes that split the groups in the first round; later rounds take ``GROWTH`` times more each.
FIRST_BYTES = 64
GROWTH = 64


def _repeated_runs(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """Byte runs that several rows share, each numbered for the next round.

    Counts are combined before the shuffle, so a run that a third of all texts
    share costs one row per task.
    """
    newest = F.max(F.struct(F.col("doc_id"), F.col("row"))).alias("newest")
    shared = rows.groupBy(*keys).agg(F.count("*").alias("n"), newest).filter("n > 1")
    return settled(shared.withColumn(number, F.monotonically_increasing_id()))


def _head(size: int) -> Column:
    return F.substring("rest", 1, size)


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Groups of rows whose texts are equal byte for byte.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, the columns named in ``carry``, ``keep_id`` (largest ``doc_id``
    of the equal texts), ``group_size`` and ``kept``, true on exactly one row of
    each group. A null text counts as empty, so null and empty texts are equal.
    Rows that repeat both id and text form a group in which one of them stays. A
    null id sorts before all others. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("rest"),
                       F.lit(None).cast("long").alias("row"), *carry)
    out = ["doc_id", *carry, "keep_id", "group_size", "kept"]
    head = rows.withColumn("head", _head(FIRST_BYTES))
    shared = _repeated_runs(head, ["head"], "part").select(F.col("head").alias("shared"), "part")
    alone = (head.drop("rest").join(shared, F.col("head") == F.col("shared"), "left_anti")
             .withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))
    done = [alone.select(*out)]
    live = settled(head.join(shared, F.col("head") == F.col("shared"))
                   .select("doc_id", *carry, "part", "rest", F.monotonically_increasing_id().alias("row")))
    size = FIRST_BYTES * GROWTH
    while not live.isEmpty():
        head = live.withColumns({"head": _head(size), "ended": F.length("rest") <= size})
        shared = _repeated_runs(head, ["part", "head", "ended"], "next").select(
            F.col("part").alias("p"), F.col("head").alias("h"), F.col("ended").alias("e"), "n", "newest", "next")
        same = (F.col("part") == F.col("p")) & (F.col("head") == F.col("h")) & (F.col("ended") == F.col("e"))
        split = settled(head.join(shared, same, "left").select(
            "doc_id", *carry, "row",
            (F.col("ended") | F.col("n").isNull()).alias("over"),
            F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("newest.doc_id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            (F.col("n").isNull() | (F.col("newest.row") == F.col("row"))).alias("kept"),
            F.col("next").alias("part"),
            F.when(~F.col("ended") & F.col("n").isNotNull(), F.expr(f"substring(rest, {size + 1})")).alias("rest"),
        ))
        done.append(split.filter("over").select(*out))
        live = split.filter("NOT over").select("doc_id", *carry, "part", "rest", "row")
        size *= GROWTH
    return reduce(DataFrame.unionByName, done)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, and the text's SHA-256."""
    docs = documents(spark, folder).withColumn("text_sha256", F.sha2(F.encode("text", "UTF-8"), 256))
    return exact_duplicates(docs, carry=("text_sha256",)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
