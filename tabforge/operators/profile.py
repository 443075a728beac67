"""Table profiles: null shares, summaries, frequencies, rates, correlations,
histograms, densities, box-plot and quantile tables.

Each profile is one wide aggregate over the table (one scan), reshaped to
long form afterwards, or a grouped aggregate with map-side partial
aggregation, so a hot key never ships its raw rows through a shuffle.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import q
from tabforge.operators.quantiles import exact_percentiles


def long_form(wide: DataFrame, entries: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Reshape a one-row table: entry ``(label, [cols])`` becomes one row."""
    structs = [F.struct(F.lit(label).alias(names[0]), *[F.col(c).alias(n) for c, n in zip(cols, names[1:])])
               for label, cols in entries]
    return wide.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and percentage of rows, per column, from one scan."""
    cols = list(df.columns) if cols is None else cols
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(q(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = [(c, [f"__null_{i}", "__rows"]) for i, c in enumerate(cols)]
    out = long_form(wide, entries, ["column_name", "null_count", "__rows"])
    return out.select("column_name", F.col("null_count").cast("long"),
                      (F.lit(100.0) * F.col("null_count") / F.col("__rows")).alias("null_pct"))


def _quartile_table(long: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Exact quartiles per group of a long table: ``by``, q1, median, q3."""
    qs = exact_percentiles(long, value, [0.25, 0.5, 0.75], by)
    pick = [F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
            for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return qs.groupBy(*[q(c) for c in by]).agg(*pick)


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max.

    Moments come from one wide aggregate; quartiles from the distributed exact
    percentiles over the columns in long form, so no task buffers a column.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    moments = df.agg(*aggs).select(F.inline(F.array(*structs)))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("__v")) for c in cols])
    quart = _quartile_table(df.select(F.inline(pairs)), "__v", ["column_name"])
    out = moments.join(quart, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", F.col("q1").alias("p25"),
                      F.col("median").alias("p50"), F.col("q3").alias("p75"), "max")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of each column, as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value"))
                      for c in cols])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its count."""
    counts = value_counts(df, cols)
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))
    out = counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("distinct"), best.alias("__best"))
    return out.select("column_name", "count", "distinct", F.col("__best.value").alias("top"),
                      (-F.col("__best.neg_n")).cast("long").alias("freq"))


def target_rate(df: DataFrame, by: list[str], target: str, z: float = 1.96) -> DataFrame:
    """Mean of a 0/1 label per group, with a normal-approximation interval.

    Bounds are ``rate -/+ z * s / sqrt(n)`` with the sample deviation ``s``;
    they are null when n < 2 and are not clipped.
    """
    y = q(target).cast("double")
    agg = df.groupBy(*[q(b) for b in by]).agg(
        F.count(y).alias("n"), F.avg(y).alias("rate"), F.stddev_samp(y).alias("__s"))
    half = F.lit(z) * F.col("__s") / F.sqrt(F.col("n"))
    return agg.withColumns({"lower": F.col("rate") - half, "upper": F.col("rate") + half}).drop("__s")


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined.

    Written with ``try_divide`` so a constant column gives null instead of an
    error under ANSI mode.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_pairs(df: DataFrame, cols: list[str], names: tuple[str, str] = ("col_a", "col_b")) -> DataFrame:
    """One row per pair (earlier, later column): pairwise-complete n and Pearson r.

    Each row expands in place into one (pair, x, y) entry per pair, and the
    entries are grouped by pair with Spark's numerically stable regression
    aggregates. Map-side partial aggregation leaves one row per pair per task
    before the shuffle, and the plan stays small however many pairs there are.
    """
    def lit(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def ref(c: str) -> str:
        return "CAST(`" + c.replace("`", "``") + "` AS DOUBLE)"

    # One SQL expression: hundreds of pairs would otherwise cost one
    # round trip to the JVM per struct field.
    entries = ", ".join(f"named_struct({lit(names[0])}, {lit(a)}, {lit(names[1])}, {lit(b)}, "
                        f"'__x', {ref(a)}, '__y', {ref(b)})"
                        for i, a in enumerate(cols) for b in cols[i + 1:])
    long = df.selectExpr(f"inline(array({entries}))")
    x, y = F.col("__x"), F.col("__y")
    return long.groupBy(names[0], names[1]).agg(F.regr_count(y, x).alias("n"), pearson(x, y).alias("corr"))


def histogram(df: DataFrame, col: str, bins: int, by: str) -> DataFrame:
    """Equal-width histogram per group over the shared min..max range.

    Bin i (1-based) covers [min + (i-1)w, min + iw); the last bin also holds
    max. Every group gets all bins, empty ones with count 0. density is
    count / (group rows * w), null when max = min.
    """
    x = q(col).cast("double")
    # The shared range is two numbers, learned first and applied as constants.
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    width = None if lo is None else (hi - lo) / bins
    rng = {"__lo": F.lit(lo).cast("double"), "__w": F.lit(width).cast("double")}
    binned = df.withColumns(rng).withColumn(
        "bin", F.when(F.col("__w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((x - F.col("__lo")) / F.col("__w")).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy(q(by).alias("__g"), F.col("bin").alias("__bin")).agg(
        F.count(F.lit(1)).alias("count"))
    groups = binned.groupBy(q(by)).agg(F.count(F.lit(1)).alias("__group_n"))
    grid = groups.withColumns(rng).select(
        q(by), "__group_n", "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    # A null group is a group of its own, so match keys null-safely.
    cond = q(by).eqNullSafe(F.col("__g")) & (F.col("bin") == F.col("__bin"))
    out = grid.join(counts, cond, "left").fillna(0, ["count"])
    return out.select(
        q(by), "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
        F.col("count").cast("long").alias("count"),
        F.try_divide(F.col("count"), F.col("__group_n") * F.col("__w")).alias("density"))


def kernel_density(df: DataFrame, col: str, by: str, grid: list[float]) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid, bandwidth ``s * n^(-1/5)``.

    Values are first collapsed to (group, value, count), so the grid product
    grows with the distinct values, not the rows. Groups with fewer than two
    values or zero deviation give null density.
    """
    x = q(col).cast("double")
    stats = df.groupBy(q(by)).agg(F.count(x).alias("__n"), F.stddev_samp(x).alias("__s"))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    distinct = df.groupBy(q(by), x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    # Each distinct value meets every point of the caller's fixed grid.
    pairs = distinct.withColumn("x", F.explode(F.array(*[F.lit(float(v)) for v in grid])))
    z = (F.col("x") - F.col("__v")) / F.col("__h")
    summed = pairs.join(stats, by).groupBy(q(by), "x", "__n", "__h", "__s").agg(
        F.sum(F.col("__c") * F.exp(-z * z / 2)).alias("__k"))
    valid = (F.col("__n") >= 2) & (F.col("__s") > 0)
    dens = F.when(valid, F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))))
    return summed.select(q(by), "x", dens.alias("density"))


def box_stats(df: DataFrame, col: str, by: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last value within
    ``whisker`` IQR of the box, and the count of values beyond them."""
    x = q(col).cast("double")
    quart = _quartile_table(df, col, [by])
    counts = df.groupBy(q(by)).agg(F.count(x).alias("n"))
    quart = counts.join(quart, by).select(q(by), "n", "q1", "median", "q3")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(whisker) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(whisker) * F.col("iqr")
    # One statistics row per group; adaptive execution broadcasts it when small.
    joined = df.select(q(by), x.alias("__x")).join(quart, by)
    agg = joined.groupBy(q(by)).agg(
        F.min(F.when(F.col("__x") >= lo_fence, F.col("__x"))).alias("low_whisker"),
        F.max(F.when(F.col("__x") <= hi_fence, F.col("__x"))).alias("high_whisker"),
        F.count_if((F.col("__x") < lo_fence) | (F.col("__x") > hi_fence)).cast("long").alias("outliers"))
    return quart.join(agg, by).select(q(by), "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


def quantile_table(df: DataFrame, cols: dict[str, Column], probs: list[float],
                   normal: bool = True) -> DataFrame:
    """Exact quantiles (position p*(n-1), linear interpolation) of several columns,
    one row per probability, beside the standard normal quantile of p."""
    pairs = F.array(*[F.struct(F.lit(name).alias("__name"), c.cast("double").alias("__v"))
                      for name, c in cols.items()])
    qs = exact_percentiles(df.select(F.inline(pairs)), "__v", probs, ["__name"])
    out = qs.groupBy("p").agg(*[F.max(F.when(F.col("__name") == name, F.col("value"))).alias(name)
                                for name in cols])
    fields = [F.col("p")]
    if normal:
        nd = NormalDist()
        normal_q = None
        for p in probs:
            normal_q = (F.when(F.col("p") == p, F.lit(nd.inv_cdf(p))) if normal_q is None
                        else normal_q.when(F.col("p") == p, F.lit(nd.inv_cdf(p))))
        fields.append(normal_q.alias("normal_q"))
    return out.select(*fields, *[F.col(name) for name in cols])


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over complete rows."""
    xc, yc = q(x).cast("double"), q(y).cast("double")
    slope = F.try_divide(F.regr_sxy(yc, xc), F.regr_sxx(yc, xc))
    agg = df.agg(F.regr_count(yc, xc).alias("n"), slope.alias("slope"),
                 F.regr_avgx(yc, xc).alias("__ax"), F.regr_avgy(yc, xc).alias("__ay"))
    return agg.select(F.col("n").cast("long"), "slope",
                      (F.col("__ay") - F.col("slope") * F.col("__ax")).alias("intercept"))


def approx_quantiles(df: DataFrame, col: str, by: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with bounded memory (rank error about
    1/accuracy of the group size), with the exact group size."""
    x = q(col).cast("double")
    agg = df.where(x.isNotNull()).groupBy(q(by)).agg(
        F.count(x).alias("n"), F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy).alias("__q"))
    entries = F.array(*[F.struct(F.lit(p).alias("p"), F.get("__q", i).alias("value")) for i, p in enumerate(probs)])
    return agg.select(q(by), "n", F.inline(entries)).select(q(by), "p", "n", "value")


def with_axis_limits(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Add the shared limits of an actual-against-predicted plot: the smallest
    and largest of both columns over all rows (two numbers, learned first and
    added as constants)."""
    lo, hi = df.agg(F.least(F.min(q(actual)), F.min(q(predicted))),
                    F.greatest(F.max(q(actual)), F.max(q(predicted)))).first()
    return df.withColumns({"axis_min": F.lit(lo).cast("double"), "axis_max": F.lit(hi).cast("double")})
