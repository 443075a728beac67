"""Exact, gap-free row numbering without a global window or a single task.

A window without ``partitionBy`` sends every row through one task. Instead the
order key is cut into ranges (buckets); each bucket is numbered by its own
window and shifted by the number of rows in all earlier buckets. The offset
table has one row per bucket, so broadcasting it is bounded by the bucket
count, which is chosen here.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import q

# Rows per range bucket that one window task numbers.
ROWS_PER_BUCKET = 2_000_000
# Upper bound on buckets, so the offset table stays small enough to broadcast.
MAX_BUCKETS = 20_000


def _with_buckets(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Assign range buckets of ``key`` from approximate quantiles."""
    n_buckets = min(MAX_BUCKETS, max(1, math.ceil(n_rows / ROWS_PER_BUCKET)))
    if n_buckets == 1 or n_rows == 0:
        return df.withColumn("__bucket", F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(key, probs, 1.0 / (4 * n_buckets))
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    keyed = df.withColumn("__bucket_key", q(key).cast("double"))
    out = Bucketizer(splits=splits, inputCol="__bucket_key", outputCol="__bucket",
                     handleInvalid="keep").transform(keyed)
    # Nulls sort first, so they get a bucket before all others; NaN sorts
    # last and stays in the bucket the Bucketizer keeps for it.
    out = out.withColumn("__bucket", F.when(F.col("__bucket_key").isNull(), F.lit(-1.0))
                         .otherwise(F.col("__bucket")))
    return out.drop("__bucket_key")


def row_index(df: DataFrame, order_by: list[str], name: str = "row_index",
              bucket_of: Column | None = None, total_name: str | None = None) -> DataFrame:
    """Add a dense 0-based number in ``order_by`` order (ascending, nulls first).

    ``order_by`` should identify rows uniquely, otherwise tied rows are
    numbered in an arbitrary order. ``bucket_of`` may give a ready bucket
    expression that is non-decreasing in the order (for example the leading
    bits of a uniform hash); otherwise buckets come from quantiles of the
    first order column, which must be numeric. ``total_name`` adds the row
    count as a column.
    """
    if bucket_of is not None:
        staged = df.withColumn("__bucket", bucket_of)
    else:
        n_rows = df.count()
        staged = _with_buckets(df, order_by[0], n_rows)
    counts = staged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__bucket_n"))
    running = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    # The offset table has one row per bucket (bounded above), so this window
    # and the broadcast below stay small whatever the table size.
    offsets = counts.select(
        "__bucket",
        (F.sum("__bucket_n").over(running) - F.col("__bucket_n")).alias("__offset"),
        F.sum("__bucket_n").over(Window.partitionBy()).alias("__total"),
    )
    numbered = staged.join(F.broadcast(offsets), "__bucket")
    within = Window.partitionBy("__bucket").orderBy(*[q(c).asc_nulls_first() for c in order_by])
    numbered = numbered.withColumn(name, (F.row_number().over(within) - 1 + F.col("__offset")).cast("long"))
    if total_name:
        numbered = numbered.withColumn(total_name, F.col("__total").cast("long"))
    return numbered.drop("__bucket", "__offset", "__total")
