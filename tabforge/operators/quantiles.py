"""Exact percentiles and modes that never hold a whole group in one task.

Spark's ``percentile`` and ``mode`` aggregates are exact, but their final
step merges every distinct value of a group into one buffer. With a hot group
(one key holding a large share of the rows) that buffer grows with the data.

:func:`exact_percentiles` first counts each group. When no group is larger
than ``in_memory_limit`` values, the built-in aggregate is used: its buffer is
bounded by that count. Otherwise each needed order statistic is found by
narrowing: every round builds a fixed-size histogram of the values still in
the statistic's bracket (a partial aggregate, so no task sees more than its
own rows), keeps the bucket that holds the wanted rank, and repeats. Once a
bracket holds at most ``finish_at`` values they are sorted directly. The
bracket state is small (a few rows per group) and is checkpointed each round,
so lineage stays short and a lost executor only repeats one round.

The interpolation is the one of Spark's ``percentile`` (and DuckDB's
``quantile_cont``): position ``h = (n - 1) * p``, value
``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])``. NaN counts as
missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import q
from tabforge.workspace import checkpoint_root

# Largest group (in non-null values) handed to the built-in exact aggregate.
IN_MEMORY_LIMIT = 1_000_000
# Buckets of one narrowing histogram.
HISTOGRAM_BUCKETS = 1024
# A bracket with at most this many values is sorted directly.
FINISH_AT = 10_000


def _key_names(by: list[str]) -> list[str]:
    return [f"__g{i}" for i in range(len(by))]


def _match(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str]) -> Column | None:
    """Null-safe equality of group keys (a null key is a group of its own)."""
    parts = [left[a].eqNullSafe(right[b]) for a, b in zip(keys, right_keys)]
    return reduce(lambda x, y: x & y, parts) if parts else None


def _values(df: DataFrame, value: str | Column, by: list[str]) -> DataFrame:
    v = (q(value) if isinstance(value, str) else value).cast("double")
    keys = _key_names(by)
    return df.select(*[q(b).alias(k) for b, k in zip(by, keys)],
                     F.when(~F.isnan(v), v).alias("__v"))


def _narrow(spark, clean: DataFrame, ranks: DataFrame, keys: list[str], buckets: int, finish_at: int) -> DataFrame:
    """Resolve every rank ``r`` (0-based) of ``ranks`` to its value."""
    checkpoint_root(spark)
    rounds = 0
    while True:
        rounds += 1
        ranks = ranks.checkpoint(eager=True)
        active = ranks.where(F.col("value").isNull())
        if active.limit(1).count() == 0:
            return ranks
        rk = [f"__b{i}" for i in range(len(keys))]
        brackets = active.select(*[F.col(k).alias(b) for k, b in zip(keys, rk)], "lo", "hi", "m").distinct()
        in_range = F.col("__v").between(F.col("lo"), F.col("hi"))
        if keys:
            joined = clean.join(brackets, _match(clean, brackets, keys, rk) & in_range)
        else:
            # Without group keys there are at most two ranks per probability,
            # so the bracket table is bounded by the caller's list.
            joined = clean.join(F.broadcast(brackets), in_range)
        small = F.col("m") <= F.lit(finish_at)
        # Rounds alternate between linear buckets (dense clusters) and buckets
        # on a signed logarithm (values spread over many orders of magnitude).
        # Both maps are monotone, so the cumulative counts stay exact.
        t = (lambda c: F.signum(c) * F.log1p(F.abs(c))) if rounds % 2 else (lambda c: c / 2)
        lo_t, hi_t, v_t = t(F.col("lo")), t(F.col("hi")), t(F.col("__v"))
        pos = F.floor(F.try_divide(v_t - lo_t, hi_t - lo_t) * F.lit(buckets))
        # lo lands in the first bucket and hi in the last, so a bracket shrinks every round.
        edge = F.when(F.col("__v") == F.col("hi"), F.lit(buckets - 1)).otherwise(F.lit(0))
        bucket = F.when(small, F.lit(-1)).otherwise(F.coalesce(F.least(pos.cast("int"), F.lit(buckets - 1)), edge))
        hist = joined.groupBy(*rk, "lo", "hi", bucket.alias("bucket")).agg(
            F.count(F.lit(1)).alias("c"), F.min("__v").alias("bmin"), F.max("__v").alias("bmax"),
            F.collect_list(F.when(small, F.col("__v"))).alias("vals"))
        # At most ``buckets`` rows per bracket.
        before = Window.partitionBy(*rk, "lo", "hi").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("cum", F.coalesce(F.sum("c").over(before), F.lit(0)))
        hk = [f"__h{i}" for i in range(len(keys))]
        hist = hist.select(*[F.col(a).alias(b) for a, b in zip(rk, hk)],
                           F.col("lo").alias("__lo"), F.col("hi").alias("__hi"), "bucket", "c", "bmin", "bmax",
                           "cum", "vals")
        cond = (active["lo"] == hist["__lo"]) & (active["hi"] == hist["__hi"])
        match = _match(active, hist, keys, hk)
        cond = cond if match is None else match & cond
        start = F.col("below") + F.col("cum")
        hit = (F.col("bucket") == -1) | ((start <= F.col("r")) & (F.col("r") < start + F.col("c")))
        step = active.join(hist, cond).where(hit)
        finished = F.col("bucket") == -1
        picked = F.element_at(F.sort_array("vals"), (F.col("r") - F.col("below") + 1).cast("int"))
        step = step.select(
            *keys, "r",
            F.when(finished, F.col("lo")).otherwise(F.col("bmin")).alias("lo"),
            F.when(finished, F.col("hi")).otherwise(F.col("bmax")).alias("hi"),
            F.when(finished, F.col("below")).otherwise(start).alias("below"),
            F.when(finished, F.col("m")).otherwise(F.col("c")).alias("m"),
            F.when(finished, picked).when(F.col("bmin") == F.col("bmax"), F.col("bmin")).alias("value"))
        ranks = ranks.where(F.col("value").isNotNull()).unionByName(step)


def exact_percentiles(df: DataFrame, value: str | Column, probs: list[float], by: list[str] | None = None,
                      in_memory_limit: int = IN_MEMORY_LIMIT, buckets: int = HISTOGRAM_BUCKETS,
                      finish_at: int = FINISH_AT) -> DataFrame:
    """Exact, interpolated percentiles of ``value`` per group of ``by``.

    Returns ``by`` columns, ``p``, ``n`` (non-null values of the group) and
    ``value`` (null when the group has no values), one row per group and
    probability. Every group of ``df`` appears, a null key being a group.
    """
    by = list(by or [])
    keys = _key_names(by)
    spark = df.sparkSession
    data = _values(df, value, by)
    clean = data.where(F.col("__v").isNotNull())
    stats = data.groupBy(*keys).agg(F.count("__v").alias("n"), F.min("__v").alias("lo"),
                                    F.max("__v").alias("hi"))
    checkpoint_root(spark)
    stats = stats.checkpoint(eager=True)
    largest = stats.agg(F.max("n")).first()[0] or 0
    plist = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = stats.select(*keys, "n", "lo", "hi", F.inline(plist))
    h = (F.col("n") - 1).cast("double") * F.col("p")
    targets = targets.withColumns({"h": h, "r0": F.floor(h).cast("long"), "r1": F.ceil(h).cast("long")})

    parr = F.array(*[F.lit(float(p)) for p in probs])
    if largest <= in_memory_limit and not keys:
        # One group: the statistics are a single row of len(probs) values.
        found = clean.agg(F.percentile("__v", parr)).first()[0] or [None] * len(probs)
        n = stats.first()["n"] if largest else 0
        rows = [(float(p), n, None if v is None else float(v)) for p, v in zip(probs, found)]
        return spark.createDataFrame(rows, "p double, n long, value double")
    if largest <= in_memory_limit:
        pk = [f"__p{i}" for i in range(len(keys))]
        agg = clean.groupBy(*[F.col(k).alias(p) for k, p in zip(keys, pk)]).agg(F.percentile("__v", parr).alias("__q"))
        joined = targets.join(agg, _match(targets, agg, keys, pk), "left")
        out = joined.select(*keys, "p", "n", F.when(F.col("n") > 0, F.get("__q", F.col("i"))).alias("value"))
    else:
        wanted = targets.where(F.col("n") > 0).select(*keys, "lo", "hi", "n",
                                                      F.explode(F.array("r0", "r1")).alias("r")).distinct()
        ranks = wanted.select(*keys, "r", "lo", "hi", F.lit(0).cast("long").alias("below"),
                              F.col("n").alias("m"), F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("value"))
        solved = _narrow(spark, clean, ranks, keys, buckets, finish_at)
        v0k = [f"__l{i}" for i in range(len(keys))]
        v1k = [f"__u{i}" for i in range(len(keys))]
        s0 = solved.select(*[F.col(k).alias(a) for k, a in zip(keys, v0k)], F.col("r").alias("__r0"),
                           F.col("value").alias("v0"))
        s1 = solved.select(*[F.col(k).alias(a) for k, a in zip(keys, v1k)], F.col("r").alias("__r1"),
                           F.col("value").alias("v1"))
        c0 = targets["r0"] == s0["__r0"]
        m0 = _match(targets, s0, keys, v0k)
        j = targets.join(s0, c0 if m0 is None else m0 & c0, "left")
        c1 = j["r1"] == s1["__r1"]
        m1 = _match(j, s1, keys, v1k)
        j = j.join(s1, c1 if m1 is None else m1 & c1, "left")
        interp = (F.col("r1") - F.col("h")) * F.col("v0") + (F.col("h") - F.col("r0")) * F.col("v1")
        out = j.select(*keys, "p", "n", F.when(F.col("r0") == F.col("r1"), F.col("v0")).otherwise(interp)
                       .alias("value"))
    return out.select(*[F.col(k).alias(b) for k, b in zip(keys, by)], "p", F.col("n").cast("long"), "value")


def exact_median(df: DataFrame, value: str | Column, by: list[str] | None = None, **kw) -> DataFrame:
    """Exact interpolated median per group: ``by`` columns, ``n``, ``median``."""
    out = exact_percentiles(df, value, [0.5], by, **kw)
    return out.select(*[q(b) for b in (by or [])], "n", F.col("value").alias("median"))


def most_frequent(df: DataFrame, col: str, by: list[str] | None = None, name: str = "mode") -> DataFrame:
    """Most frequent non-null value of ``col`` per group; ties go to the smallest.

    Two grouped aggregates, both with map-side partial aggregation: counts per
    (group, value), then the best (count, value) per group. A hot group is
    spread over the tasks of the first aggregate, and the second only sees its
    distinct values.
    """
    by = list(by or [])
    counts = df.where(q(col).isNotNull()).groupBy(*[q(b) for b in by], q(col).alias("__v")).agg(
        F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*[q(b) for b in by]).agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col("__v").alias("v"))).alias("__best"))
    return best.select(*[q(b) for b in by], F.col("__best.v").alias(name))
