"""Seeded splits and folds that do not depend on partitioning or row order.

Every row gets a 60-bit hash of ``"<seed>:<key>"`` (the first 15 hex digits
of its MD5). Rows are ranked by (hash, key) with the distributed
:func:`~tabforge.operators.ordering.row_index`, so split sizes are exact:
the hold-out is the ``ceil(test_size * n)`` rows of smallest hash. The same
seed and keys give the same assignment on any cluster; the assignment does
not follow key order or any column value.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.columns import q
from tabforge.operators.ordering import row_index

HASH_BITS = 60
# Buckets for numbering hashed rows: the hash is uniform, so its leading bits
# give balanced, order-preserving buckets with no extra pass over the data.
HASH_BUCKET_BITS = 12


def seeded_hash(key: Column, seed: int | str) -> Column:
    """Uniform 60-bit non-negative hash of ``"<seed>:<key>"``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _ceil_share(share: float, n: Column) -> Column:
    """Exact ``ceil(share * n)`` in integer arithmetic."""
    frac = Fraction(str(share))
    return F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("long")


def hash_rank(df: DataFrame, key: str, seed: int | str, name: str = "__rank") -> DataFrame:
    """Rank rows 0..n-1 by their seeded hash (ties by key); adds ``__n``."""
    hashed = df.withColumn("__h", seeded_hash(q(key), seed))
    bucket = F.shiftright(F.col("__h"), HASH_BITS - HASH_BUCKET_BITS)
    ranked = row_index(hashed, ["__h", key], name=name, bucket_of=bucket, total_name="__n")
    return ranked.drop("__h")


def holdout_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 42,
                  names: tuple[str, str] = ("fit", "holdout"), col: str = "split") -> DataFrame:
    """Unstratified split; the hold-out holds exactly ``ceil(test_size * n)`` rows."""
    ranked = hash_rank(df, key, seed)
    n_test = _ceil_share(test_size, F.col("__n"))
    return ranked.withColumn(col, F.when(F.col("__rank") < n_test, names[1]).otherwise(names[0])) \
                 .drop("__rank", "__n")


def three_way_split(df: DataFrame, key: str, seed: int = 1, test_size: float = 0.2,
                    valid_size: float = 0.3, col: str = "split") -> DataFrame:
    """Test takes ``ceil(test_size * n)``; validation ``ceil(valid_size * m)`` of the rest m."""
    ranked = hash_rank(df, key, seed)
    n_test = _ceil_share(test_size, F.col("__n"))
    n_valid = _ceil_share(valid_size, F.col("__n") - n_test)
    split = (F.when(F.col("__rank") < n_test, "test")
             .when(F.col("__rank") < n_test + n_valid, "valid").otherwise("train"))
    return ranked.withColumn(col, split).drop("__rank", "__n")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, col: str = "fold") -> DataFrame:
    """``k`` disjoint folds whose sizes differ by at most one, larger folds first."""
    ranked = hash_rank(df, key, seed)
    return ranked.withColumn(col, (F.col("__rank") % k).cast("int")).drop("__rank", "__n")
