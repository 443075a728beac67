"""Polymers: molecule keys, outside label sources, label merge, molecule
structure features, feature screening, folds, baseline scores and the
cross-validated multi-target model.

A molecule may be spelled several ways. ``mol_aliases`` maps every spelling
to one ``mol_id``, so rows from different sources meet on that id. The
molecule graph (``mol_atoms``, ``mol_bonds``) gives count and path features
computed once per distinct molecule and joined back by ``mol_id``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.numeric import DECIMAL_PATTERN, parse_decimal
from tabforge.functions.smiles import COUNTS, smiles_counts
from tabforge.functions.text import strip_whitespace
from tabforge.operators.featurize import featurize_distinct
from tabforge.operators.fingerprint import neighborhood_fingerprint, neighborhood_identifiers
from tabforge.operators.graphs import cycle_count, graph_components, graph_features, undirected_edges
from tabforge.operators.quantiles import exact_median
from tabforge.operators.set_search import most_similar
from tabforge.operators.split import assign_folds
from tabforge.plans.common import load

TARGETS = ["tg", "ffv", "tc", "density", "rg"]
# Outside label sources in the order they are applied (earlier wins), with the
# target each one measures and the offset that brings it to common units.
SOURCES = [("tc_mean", "tc", 0.0), ("tg_celsius", "tg", 0.0), ("tg_kelvin", "tg", -273.15),
           ("density_raw", "density", -0.118)]
# Text that marks a missing value in the density source.
JUNK_VALUES = ["nylon"]
# Fixed scoring range (max - min) of each target for the scaled MAE.
TARGET_RANGES = {"tg": 620.2797376, "ffv": 0.55010467, "tc": 0.4775, "density": 1.092307675, "rg": 24.944550505}
# Element symbols counted by the descriptors ('*' marks a chain end).
DESCRIPTOR_ELEMENTS = {"n_ends": ["*"], "n_carbon": ["C"], "n_oxygen": ["O"], "n_nitrogen": ["N"],
                       "n_halogen": ["F", "Cl"], "n_silicon": ["Si"], "n_sulfur": ["S"]}
DESCRIPTOR_COLUMNS = ["n_atoms", "n_ends", "n_carbon", "n_oxygen", "n_nitrogen", "n_halogen", "n_silicon",
                      "n_sulfur", "n_aromatic", "net_charge", "n_double", "n_aromatic_bonds", "frac_aromatic"]
GRAPH_COLUMNS = ["components", "diameter", "mean_path", "cycles"]
FOLDS = 5
FOLD_SEED = 42


def polymers(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, folder, "polymers", columns)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


# --- molecule keys -----------------------------------------------------------

def with_mol_id(df: DataFrame, aliases: DataFrame, key: str = "smiles") -> DataFrame:
    """Add ``mol_id`` by exact match of ``key`` to an alias (null when none matches)."""
    a = aliases.select(F.col("alias").alias("__alias"), "mol_id")
    return df.join(a, df[key] == a["__alias"], "left").drop("__alias")


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "mol_aliases", ["alias", "mol_id", "is_canonical"])


def molecule_key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """One molecule id per polymer row, with that molecule's canonical spelling."""
    p = polymers(spark, folder, ["polymer_id", "smiles"])
    al = aliases(spark, folder)
    keyed = with_mol_id(p, al)
    canon = al.where(F.col("is_canonical")).select(F.col("mol_id").alias("__m"), F.col("alias").alias("canonical"))
    return keyed.join(canon, keyed["mol_id"] == canon["__m"], "left").select("polymer_id", "smiles", "mol_id",
                                                                              "canonical")


MOLECULE_KEY_NORMALIZATION_SQL = """
SELECT p.polymer_id, p.smiles, a.mol_id, c.alias AS canonical
FROM polymers p LEFT JOIN mol_aliases a ON p.smiles = a.alias
LEFT JOIN (SELECT mol_id, alias FROM mol_aliases WHERE is_canonical) c ON a.mol_id = c.mol_id
"""


def keyed_polymers(spark: SparkSession, folder: str) -> DataFrame:
    """Polymers with their ``mol_id``."""
    return with_mol_id(polymers(spark, folder), aliases(spark, folder))


# --- outside sources ---------------------------------------------------------

def _source_target() -> F.Column:
    expr = None
    for name, target, _ in SOURCES:
        expr = F.when(F.col("source") == name, target) if expr is None else expr.when(F.col("source") == name, target)
    return expr


def _source_offset() -> F.Column:
    expr = None
    for name, _, offset in SOURCES:
        expr = (F.when(F.col("source") == name, F.lit(offset)) if expr is None
                else expr.when(F.col("source") == name, F.lit(offset)))
    return expr


def parsed_extra(spark: SparkSession, folder: str) -> DataFrame:
    """Outside values as numbers in common units; junk and unparseable text dropped."""
    e = load(spark, folder, "polymer_extra", ["source", "smiles", "raw_value"])
    text = strip_whitespace(F.col("raw_value"))
    value = F.when(~text.isin(*JUNK_VALUES), parse_decimal(text))
    out = e.select("source", "smiles", _source_target().alias("target"),
                   (value + _source_offset()).alias("value"))
    return out.where(F.col("value").isNotNull() & F.col("target").isNotNull())


def clean_density_source(spark: SparkSession, folder: str) -> DataFrame:
    """The density source as numbers in common units (minus its 0.118 bias), junk dropped."""
    e = parsed_extra(spark, folder).where(F.col("source") == "density_raw")
    return e.select("smiles", F.col("value").alias("density"))


_PARSE_SQL = f"""
parsed AS (
  SELECT source, smiles, regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g') AS t FROM polymer_extra
), valued AS (
  SELECT source, smiles,
         CASE source WHEN 'tc_mean' THEN 'tc' WHEN 'tg_celsius' THEN 'tg' WHEN 'tg_kelvin' THEN 'tg'
                     WHEN 'density_raw' THEN 'density' END AS target,
         CASE WHEN t <> 'nylon' AND regexp_matches(t, '{DECIMAL_PATTERN}') THEN
           t::DOUBLE + CASE source WHEN 'tg_kelvin' THEN -273.15 WHEN 'density_raw' THEN -0.118 ELSE 0.0 END
         END AS value
  FROM parsed
), clean AS (SELECT * FROM valued WHERE value IS NOT NULL AND target IS NOT NULL)"""

CLEAN_DENSITY_SOURCE_SQL = f"WITH {_PARSE_SQL}\nSELECT smiles, value AS density FROM clean WHERE source = 'density_raw'"


def source_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per (source, mol_id): the target, the number of values and their mean."""
    keyed = with_mol_id(parsed_extra(spark, folder), aliases(spark, folder)).where(F.col("mol_id").isNotNull())
    return keyed.groupBy("source", "mol_id", "target").agg(F.count(F.lit(1)).alias("n"),
                                                           F.avg("value").alias("value"))


def mean_label_per_molecule(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated outside measurements of a molecule collapsed to their mean."""
    return source_means(spark, folder).select("source", "mol_id", "target", "n", "value")


MEAN_LABEL_PER_MOLECULE_SQL = f"""
WITH {_PARSE_SQL}
SELECT c.source, a.mol_id, c.target, count(*) AS n, avg(c.value) AS value
FROM clean c JOIN mol_aliases a ON c.smiles = a.alias GROUP BY c.source, a.mol_id, c.target
"""


#: Sources of the same target whose values are compared; ``base`` stands for the training polymers.
SOURCE_PAIRS = [("tc", "base", "tc_mean"), ("tg", "base", "tg_celsius"), ("tg", "base", "tg_kelvin"),
                ("tg", "tg_celsius", "tg_kelvin"), ("density", "base", "density_raw")]


def label_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far label sources differ on the molecules they share, one row per pair of sources.

    A source with a wrong unit or offset shows as a mean difference far from zero,
    a noisy one as a large mean absolute difference. Each molecule counts once,
    with the mean of its values in common units.
    """
    targets = list(dict.fromkeys(target for target, _, _ in SOURCE_PAIRS))
    train = with_mol_id(_train(polymers(spark, folder, ["dataset", "smiles", *targets])), aliases(spark, folder))
    means = train.where(F.col("mol_id").isNotNull()).groupBy("mol_id").agg(*[F.avg(t).alias(t) for t in targets])
    base = means.select("mol_id", F.inline(F.array(*[
        F.struct(F.lit("base").alias("source"), F.lit(t).alias("target"), F.col(t).alias("value")) for t in targets])))
    values = base.unionByName(source_means(spark, folder).select("mol_id", "source", "target", "value"))
    # All values of a molecule meet in one row, so no pair of sources needs a join of its own.
    names = ["base", *[name for name, _, _ in SOURCES]]
    met = values.groupBy("mol_id", "target").agg(*[F.max(F.when(F.col("source") == n, F.col("value"))).alias(n) for n in names])
    pairs = F.array(*[F.struct(F.lit(t).alias("of"), F.lit(a).alias("source_a"), F.lit(b).alias("source_b"),
                               (F.col(b) - F.col(a)).alias("difference")) for t, a, b in SOURCE_PAIRS])
    differences = met.select("target", F.inline(pairs)).where((F.col("target") == F.col("of")) & F.col("difference").isNotNull())
    pair = ["source_a", "source_b"]
    summary = differences.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), F.avg("difference").alias("mean_difference"),
                                             F.avg(F.abs("difference")).alias("mean_abs_difference"))
    median = exact_median(differences, "difference", pair).select(*pair, F.col("median").alias("median_difference"))
    every = spark.createDataFrame(SOURCE_PAIRS, "target string, source_a string, source_b string")
    return every.join(summary, pair, "left").join(median, pair, "left").select(
        "target", *pair, F.coalesce("n", F.lit(0)).alias("shared"), "mean_difference", "median_difference", "mean_abs_difference")


LABEL_SOURCE_AGREEMENT_SQL = f"""
WITH {_PARSE_SQL},
v AS (
  SELECT a.mol_id, c.source, c.target, avg(c.value) AS value
  FROM clean c JOIN mol_aliases a ON c.smiles = a.alias GROUP BY ALL
  UNION ALL
  SELECT a.mol_id, 'base', l.target, avg(l.value)
  FROM (UNPIVOT (SELECT smiles, tc, tg, density FROM polymers WHERE dataset = 'train')
        ON tc, tg, density INTO NAME target VALUE value) l JOIN mol_aliases a ON l.smiles = a.alias GROUP BY ALL
), p(target, source_a, source_b) AS (
  VALUES {", ".join(str(pair) for pair in SOURCE_PAIRS)}
), d AS (
  SELECT x.target, x.source AS source_a, y.source AS source_b, y.value - x.value AS difference
  FROM v x JOIN v y ON x.mol_id = y.mol_id AND x.target = y.target
)
SELECT p.target, p.source_a, p.source_b, count(difference) AS shared, avg(difference) AS mean_difference,
       median(difference) AS median_difference, avg(abs(difference)) AS mean_abs_difference
FROM p LEFT JOIN d USING (target, source_a, source_b) GROUP BY ALL
"""


def shared_and_new_molecules(spark: SparkSession, folder: str) -> DataFrame:
    """Outside-source molecules: 'shared' with the training polymers or 'new'."""
    al = aliases(spark, folder)
    extra = with_mol_id(load(spark, folder, "polymer_extra", ["smiles"]), al)
    keys = extra.where(F.col("mol_id").isNotNull()).select("mol_id").distinct()
    train_keys = with_mol_id(_train(polymers(spark, folder, ["dataset", "smiles"])), al) \
        .where(F.col("mol_id").isNotNull()).select(F.col("mol_id").alias("__t")).distinct()
    return keys.join(train_keys, keys["mol_id"] == train_keys["__t"], "left").select(
        "mol_id", F.when(F.col("__t").isNotNull(), "shared").otherwise("new").alias("status"))


SHARED_AND_NEW_MOLECULES_SQL = """
WITH k AS (SELECT DISTINCT a.mol_id FROM polymer_extra e JOIN mol_aliases a ON e.smiles = a.alias),
t AS (SELECT DISTINCT a.mol_id FROM polymers p JOIN mol_aliases a ON p.smiles = a.alias WHERE p.dataset = 'train')
SELECT k.mol_id, CASE WHEN t.mol_id IS NOT NULL THEN 'shared' ELSE 'new' END AS status
FROM k LEFT JOIN t ON k.mol_id = t.mol_id
"""


def test_molecules_without_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Test polymers whose molecule never occurs among the training polymers."""
    p = keyed_polymers(spark, folder)
    test = p.where(F.col("dataset") == "test").select("polymer_id", "mol_id")
    train_keys = _train(p).where(F.col("mol_id").isNotNull()).select("mol_id")
    return test.join(train_keys, "mol_id", "left_anti").select("polymer_id", "mol_id")


TEST_MOLECULES_WITHOUT_LABELS_SQL = """
WITH k AS (SELECT p.*, a.mol_id FROM polymers p LEFT JOIN mol_aliases a ON p.smiles = a.alias)
SELECT polymer_id, mol_id FROM k
WHERE dataset = 'test' AND (mol_id IS NULL OR mol_id NOT IN (SELECT mol_id FROM k WHERE dataset = 'train'
                                                           AND mol_id IS NOT NULL))
"""


# --- label merge -------------------------------------------------------------

def _merge_steps(spark: SparkSession, folder: str):
    """Apply the sources in order at the level of molecule keys.

    Returns the training rows, the key table after each source, and the
    per-key counts needed to report label gains. Working per key keeps each
    step a join of two key tables; the rows are touched only once at the end.
    """
    base = _train(keyed_polymers(spark, folder)).select("polymer_id", "mol_id", *TARGETS)
    means = source_means(spark, folder)
    keyed = base.where(F.col("mol_id").isNotNull())
    keys = keyed.groupBy("mol_id").agg(
        F.lit(True).alias("in_base"), F.lit(None).cast("string").alias("origin"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(t).alias(f"n_lab_{t}") for t in TARGETS],
        *[F.lit(None).cast("double").alias(f"fill_{t}") for t in TARGETS])
    null_key_labels = base.where(F.col("mol_id").isNull()).agg(*[F.count(t).alias(t) for t in TARGETS])
    states = [keys]
    for name, target, _ in SOURCES:
        m = means.where(F.col("source") == name).select(F.col("mol_id").alias("__m"), F.col("value").alias("__v"))
        joined = keys.join(m, keys["mol_id"] == m["__m"], "full_outer")
        present = F.col("mol_id").isNotNull()
        labelled = (F.col(f"n_lab_{target}") > 0) | F.col(f"fill_{target}").isNotNull()
        cols = {
            "mol_id": F.coalesce("mol_id", "__m"),
            "in_base": F.coalesce("in_base", F.lit(False)),
            "origin": F.when(present, F.col("origin")).otherwise(F.lit(name)),
            "n_rows": F.coalesce("n_rows", F.lit(1)),
        }
        for t in TARGETS:
            cols[f"n_lab_{t}"] = F.coalesce(f"n_lab_{t}", F.lit(0))
            if t == target:
                cols[f"fill_{t}"] = F.when(~present, F.col("__v")).when(
                    ~labelled & F.col("__v").isNotNull(), F.col("__v")).otherwise(F.col(f"fill_{t}"))
            else:
                cols[f"fill_{t}"] = F.col(f"fill_{t}")
        keys = joined.select(*[c.alias(k) for k, c in cols.items()])
        states.append(keys)
    return base, states, null_key_labels


def _labelled_rows(keys: DataFrame, target: str) -> F.Column:
    return F.sum(F.when(F.col("in_base"), F.col(f"n_lab_{target}")
                        + F.when(F.col(f"fill_{target}").isNotNull(), F.col("n_rows")).otherwise(0))
                 .otherwise(F.when(F.col(f"fill_{target}").isNotNull(), 1).otherwise(0)))


def merged_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows plus outside labels; see :func:`polymer_label_merge`."""
    base, states, _ = _merge_steps(spark, folder)
    final = states[-1]
    fills = final.where(F.col("in_base")).select(F.col("mol_id").alias("__k"),
                                                 *[F.col(f"fill_{t}") for t in TARGETS])
    rows = base.join(fills, base["mol_id"] == fills["__k"], "left").select(
        "polymer_id", "mol_id", F.lit("base").alias("origin"),
        *[F.coalesce(F.col(t), F.col(f"fill_{t}")).alias(t) for t in TARGETS])
    appended = final.where(~F.col("in_base")).select(
        F.lit(None).cast("long").alias("polymer_id"), "mol_id", "origin",
        *[F.col(f"fill_{t}").alias(t) for t in TARGETS])
    return rows.unionByName(appended)


def polymer_label_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Training polymers with outside labels added where a molecule had none for
    that target, plus one appended row per molecule only a source knows.
    Measured values are never overridden and earlier sources win."""
    return merged_labels(spark, folder)


def label_merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Labels gained and molecules appended by each source, in order."""
    _, states, null_key_labels = _merge_steps(spark, folder)
    parts = []
    for i, (name, target, _) in enumerate(SOURCES):
        before, after = states[i], states[i + 1]
        # Three one-row aggregates side by side: stacked, then collapsed.
        none = F.lit(None).cast("long")
        b = before.agg(_labelled_rows(before, target).alias("b"), F.count(F.lit(1)).alias("kb"),
                       none.alias("a"), none.alias("ka"), none.alias("nk"))
        a = after.agg(none.alias("b"), none.alias("kb"), _labelled_rows(after, target).alias("a"),
                      F.count(F.lit(1)).alias("ka"), none.alias("nk"))
        nk = null_key_labels.select(none.alias("b"), none.alias("kb"), none.alias("a"), none.alias("ka"),
                                    F.col(target).alias("nk"))
        row = b.unionByName(a).unionByName(nk).agg(*[F.max(c).alias(c) for c in ("b", "kb", "a", "ka", "nk")])
        parts.append(row.select(
            F.lit(i).alias("__order"), F.lit(name).alias("source"), F.lit(target).alias("target"),
            (F.coalesce("b", F.lit(0)) + F.col("nk")).cast("long").alias("labels_before"),
            (F.coalesce("a", F.lit(0)) + F.col("nk")).cast("long").alias("labels_after"),
            (F.col("ka") - F.col("kb")).cast("long").alias("keys_appended")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "target", "labels_before", "labels_after",
                      (F.col("labels_after") - F.col("labels_before")).alias("gained"), "keys_appended")


def _merge_sql() -> str:
    """Row-level statement of the merge: each step rewrites the whole table."""
    steps = [f"""t0 AS (
  SELECT p.polymer_id, a.mol_id, 'base' AS origin, p.tg, p.ffv, p.tc, p.density, p.rg
  FROM polymers p LEFT JOIN mol_aliases a ON p.smiles = a.alias WHERE p.dataset = 'train')"""]
    for i, (name, target, _) in enumerate(SOURCES):
        prev, cur = f"t{i}", f"t{i + 1}"
        cols = ", ".join(
            (f"CASE WHEN t.mol_id IS NOT NULL AND t.mol_id NOT IN (SELECT mol_id FROM {prev} WHERE {target} IS NOT NULL "
             f"AND mol_id IS NOT NULL) THEN coalesce(m.value, t.{target}) ELSE t.{target} END AS {target}")
            if c == target else f"t.{c}" for c in TARGETS)
        app = ", ".join("m.value" if c == target else "NULL::DOUBLE" for c in TARGETS)
        steps.append(f"""m{i} AS (SELECT mol_id, value FROM means WHERE source = '{name}'),
{cur} AS (
  SELECT t.polymer_id, t.mol_id, t.origin, {cols}
  FROM {prev} t LEFT JOIN m{i} m ON t.mol_id = m.mol_id
  UNION ALL
  SELECT NULL::BIGINT, m.mol_id, '{name}', {app}
  FROM m{i} m WHERE m.mol_id NOT IN (SELECT mol_id FROM {prev} WHERE mol_id IS NOT NULL))""")
    means = """means AS (SELECT c.source, a.mol_id, avg(c.value) AS value
  FROM clean c JOIN mol_aliases a ON c.smiles = a.alias GROUP BY c.source, a.mol_id)"""
    return f"WITH {_PARSE_SQL},\n{means},\n" + ",\n".join(steps)


_MERGE_CTES = _merge_sql()

POLYMER_LABEL_MERGE_SQL = _MERGE_CTES + "\nSELECT polymer_id, mol_id, origin, tg, ffv, tc, density, rg FROM t4"

LABEL_MERGE_REPORT_SQL = _MERGE_CTES + "\n" + "UNION ALL\n".join(
    f"""SELECT '{name}' AS source, '{target}' AS target,
  (SELECT count({target}) FROM t{i}) AS labels_before, (SELECT count({target}) FROM t{i + 1}) AS labels_after,
  (SELECT count({target}) FROM t{i + 1}) - (SELECT count({target}) FROM t{i}) AS gained,
  (SELECT count(*) FROM t{i + 1}) - (SELECT count(*) FROM t{i}) AS keys_appended
""" for i, (name, target, _) in enumerate(SOURCES))


# --- label statistics --------------------------------------------------------

def _long_labels(df: DataFrame, key_cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in TARGETS])
    return df.select(*key_cols, F.inline(pairs))


def polymer_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training rows per target, and their share of all training rows."""
    p = _train(polymers(spark, folder, ["dataset"] + TARGETS))
    wide = p.agg(F.count(F.lit(1)).alias("rows"), *[F.count(t).alias(t) for t in TARGETS])
    entries = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("labelled")) for t in TARGETS])
    return wide.select("rows", F.inline(entries)).select(
        "target", "labelled", "rows", (F.col("labelled") / F.col("rows")).alias("share"))


POLYMER_LABEL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, count({t}) AS labelled, count(*) AS rows, count({t}) / count(*) AS share "
    f"FROM polymers WHERE dataset = 'train'" for t in TARGETS)


def target_weights(counts: DataFrame) -> DataFrame:
    """Weights from per-target label counts ``(target, n)``: rare targets weigh more;
    the weights sum to the number of targets with labels."""
    c = counts.where(F.col("n") > 0)
    # Windows over one row per target.
    whole = Window.partitionBy()
    inv = F.sqrt(F.lit(1.0) / F.col("n"))
    return c.select("target", "n", (F.count(F.lit(1)).over(whole) * inv / F.sum(inv).over(whole)).alias("weight"))


def polymer_target_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-target weights of the weighted MAE score."""
    p = _train(polymers(spark, folder, ["dataset"] + TARGETS))
    counts = _long_labels(p, []).groupBy("target").agg(F.count("y").alias("n"))
    return target_weights(counts)


_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, count({t}) AS n FROM polymers WHERE dataset = 'train'" for t in TARGETS)

POLYMER_TARGET_WEIGHTS_SQL = f"""
WITH c AS ({_COUNTS_SQL}), k AS (SELECT * FROM c WHERE n > 0)
SELECT target, n, count(*) OVER () * sqrt(1.0 / n) / sum(sqrt(1.0 / n)) OVER () AS weight FROM k
"""


def _ranges(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TARGET_RANGES.items()), "target string, range double")


def weighted_scores(errors: DataFrame, weights: DataFrame, spark: SparkSession) -> DataFrame:
    """Per-target MAE and range-scaled MAE, plus a 'weighted' row.

    ``errors`` has ``target`` and ``abs_error`` per labelled cell. The fixed
    range table has one row per target, so it is broadcast.
    """
    per = errors.groupBy("target").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))
    per = per.join(F.broadcast(_ranges(spark)), "target").join(weights.select("target", "weight"), "target")
    per = per.withColumn("scaled_mae", F.col("mae") / F.col("range"))
    total = per.agg(F.sum("n").alias("n"), (F.sum(F.col("weight") * F.col("scaled_mae")) / F.sum("weight"))
                    .alias("scaled_mae"))
    weighted = total.select(F.lit("weighted").alias("target"), F.col("n").cast("long"),
                            F.lit(None).cast("double").alias("mae"), "scaled_mae",
                            F.lit(None).cast("double").alias("weight"))
    return per.select("target", F.col("n").cast("long"), "mae", "scaled_mae", "weight").unionByName(weighted)


def mean_baseline_weighted_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted, range-scaled MAE of predicting each target by its training mean."""
    p = _train(polymers(spark, folder, ["dataset"] + TARGETS))
    long = _long_labels(p, []).where(F.col("y").isNotNull())
    means = long.groupBy("target").agg(F.avg("y").alias("p"), F.count(F.lit(1)).alias("n"))
    errors = long.join(means, "target").select("target", F.abs(F.col("y") - F.col("p")).alias("abs_error"))
    return weighted_scores(errors, target_weights(means), spark)


MEAN_BASELINE_WEIGHTED_MAE_SQL = f"""
WITH long AS ({" UNION ALL ".join(f"SELECT '{t}' AS target, {t} AS y FROM polymers WHERE dataset = 'train' AND {t} IS NOT NULL" for t in TARGETS)}),
m AS (SELECT target, avg(y) AS p, count(*) AS n FROM long GROUP BY target),
w AS (SELECT target, count(*) OVER () * sqrt(1.0 / n) / sum(sqrt(1.0 / n)) OVER () AS weight FROM m),
r(target, range) AS (VALUES {", ".join(f"('{t}', {v}::DOUBLE)" for t, v in TARGET_RANGES.items())}),
per AS (SELECT l.target, count(*) AS n, avg(abs(l.y - m.p)) AS mae, avg(abs(l.y - m.p)) / r.range AS scaled_mae, w.weight
        FROM long l JOIN m ON l.target = m.target JOIN r ON l.target = r.target JOIN w ON l.target = w.target
        GROUP BY l.target, r.range, w.weight)
SELECT target, n, mae, scaled_mae, weight FROM per
UNION ALL
SELECT 'weighted', sum(n), NULL, sum(weight * scaled_mae) / sum(weight), NULL FROM per
"""


def override_known(pred: DataFrame, known_rows: DataFrame) -> DataFrame:
    """Replace predictions by the measured value of the same molecule.

    ``pred`` has ``polymer_id, mol_id`` and the target columns; ``known_rows``
    has ``polymer_id, mol_id`` and measured targets. For each molecule and
    target the value of the labelled row with the smallest polymer_id wins.
    """
    firsts = known_rows.where(F.col("mol_id").isNotNull()).groupBy("mol_id").agg(*[
        F.min(F.when(F.col(t).isNotNull(), F.struct(F.col("polymer_id"), F.col(t).alias("v"))))["v"]
        .alias(f"__known_{t}") for t in TARGETS])
    joined = pred.join(firsts, "mol_id", "left")
    return joined.select("polymer_id", *[F.coalesce(F.col(f"__known_{t}"), F.col(t)).alias(t) for t in TARGETS])


def override_known_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Training-mean stand-in predictions for test polymers, replaced by a measured
    value of the same molecule wherever one exists."""
    p = keyed_polymers(spark, folder)
    train = _train(p)
    # One mean per target, learned first and applied as constants.
    means = train.agg(*[F.avg(t).alias(t) for t in TARGETS]).first()
    test = p.where(F.col("dataset") == "test").select("polymer_id", "mol_id")
    pred = test.withColumns({t: F.lit(means[t]).cast("double") for t in TARGETS})
    return override_known(pred, train.select("polymer_id", "mol_id", *TARGETS))


OVERRIDE_KNOWN_PREDICTIONS_SQL = f"""
WITH k AS (SELECT p.*, a.mol_id FROM polymers p LEFT JOIN mol_aliases a ON p.smiles = a.alias),
means AS (SELECT {", ".join(f"avg({t}) AS {t}" for t in TARGETS)} FROM k WHERE dataset = 'train'),
{", ".join(f"kn_{t} AS (SELECT mol_id, arg_min({t}, polymer_id) AS v FROM k WHERE dataset = 'train' AND {t} IS NOT NULL AND mol_id IS NOT NULL GROUP BY mol_id)" for t in TARGETS)}
SELECT k.polymer_id, {", ".join(f"coalesce(kn_{t}.v, means.{t}) AS {t}" for t in TARGETS)}
FROM k CROSS JOIN means {" ".join(f"LEFT JOIN kn_{t} ON k.mol_id = kn_{t}.mol_id" for t in TARGETS)}
WHERE k.dataset = 'test'
"""


# --- molecule structure ------------------------------------------------------

def molecule_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Count descriptors of each molecule, computed once per distinct molecule."""
    atoms = load(spark, folder, "mol_atoms", ["mol_id", "atom_idx", "element", "aromatic", "charge"]).distinct()
    bonds = load(spark, folder, "mol_bonds", ["mol_id", "src_atom", "dst_atom", "bond_order"]).distinct()
    counts = [F.count(F.lit(1)).alias("n_atoms")]
    counts += [F.count_if(F.col("element").isin(*els)).alias(name) for name, els in DESCRIPTOR_ELEMENTS.items()]
    counts += [F.count_if(F.col("aromatic")).alias("n_aromatic"), F.sum("charge").cast("long").alias("net_charge")]
    a = atoms.groupBy("mol_id").agg(*counts)
    b = bonds.groupBy("mol_id").agg(F.count_if(F.col("bond_order") == 2.0).alias("n_double"),
                                    F.count_if(F.col("bond_order") == 1.5).alias("n_aromatic_bonds"))
    out = a.join(b, "mol_id", "left").fillna(0, ["n_double", "n_aromatic_bonds"])
    out = out.withColumn("frac_aromatic", F.col("n_aromatic") / F.col("n_atoms"))
    return out.select("mol_id", *[F.col(c).cast("long") if c != "frac_aromatic" else F.col(c)
                                  for c in DESCRIPTOR_COLUMNS])


MOLECULE_DESCRIPTORS_SQL = f"""
WITH a AS (SELECT mol_id, count(*) AS n_atoms,
  {", ".join(f"count(*) FILTER (WHERE element IN ({', '.join(repr(e) for e in els)})) AS {name}" for name, els in DESCRIPTOR_ELEMENTS.items())},
  count(*) FILTER (WHERE aromatic) AS n_aromatic, sum(charge)::BIGINT AS net_charge
  FROM (SELECT DISTINCT * FROM mol_atoms) GROUP BY mol_id),
b AS (SELECT mol_id, count(*) FILTER (WHERE bond_order = 2) AS n_double, count(*) FILTER (WHERE bond_order = 1.5) AS n_aromatic_bonds
  FROM (SELECT DISTINCT * FROM mol_bonds) GROUP BY mol_id)
SELECT a.mol_id, n_atoms, n_ends, n_carbon, n_oxygen, n_nitrogen, n_halogen, n_silicon, n_sulfur, n_aromatic, net_charge,
       coalesce(n_double, 0) AS n_double, coalesce(n_aromatic_bonds, 0) AS n_aromatic_bonds,
       n_aromatic / n_atoms AS frac_aromatic
FROM a LEFT JOIN b ON a.mol_id = b.mol_id
"""


# Fingerprint size: bit positions the neighbourhood identifiers fold into.
FINGERPRINT_BITS = 2048


def molecule_neighborhood_fingerprint(spark: SparkSession, folder: str, radius: int = 2,
                                      n_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Hashed atom-neighbourhood bits (radius 0..2) of every molecule, long
    form: (mol_id, bit, count). The same molecule numbered differently gets
    the same bits."""
    atoms = load(spark, folder, "mol_atoms", ["mol_id", "atom_idx", "element", "aromatic", "charge"])
    bonds = load(spark, folder, "mol_bonds", ["mol_id", "src_atom", "dst_atom", "bond_order"])
    return neighborhood_fingerprint(atoms, bonds, radius, n_bits)


def molecule_text_features(spark: SparkSession, folder: str, featurizer=smiles_counts, features: str = COUNTS) -> DataFrame:
    """Features of every distinct molecule text of the polymers and the outside sources, from the text alone.

    By default they are counts of what the text writes; a caller may bring another
    featurizer with columns of its own.
    """
    texts = polymers(spark, folder, ["smiles"]).unionByName(load(spark, folder, "polymer_extra", ["smiles"]))
    return featurize_distinct(texts, "smiles", featurizer, features)


def nearest_training_molecule(spark: SparkSession, folder: str) -> DataFrame:
    """For each test polymer, the most similar other molecule among the training polymers.

    Molecules are compared by the share of common atom environments of radius 0 to 2.
    A polymer whose molecule is unknown or has no atoms has no neighbour.
    """
    atoms = load(spark, folder, "mol_atoms", ["mol_id", "atom_idx", "element", "aromatic", "charge"])
    bonds = load(spark, folder, "mol_bonds", ["mol_id", "src_atom", "dst_atom", "bond_order"])
    environments = neighborhood_identifiers(atoms, bonds, radius=2, degree_first=False).select(
        F.col("mol_id").alias("id"), F.xxhash64("radius", "env").alias("element"))
    keyed = with_mol_id(polymers(spark, folder, ["polymer_id", "dataset", "smiles"]), aliases(spark, folder))
    test = keyed.where(F.col("dataset") == "test").select("polymer_id", "mol_id")
    found = most_similar(environments, _train(keyed).select(F.col("mol_id").alias("id")), test.select(F.col("mol_id").alias("id")))
    return test.join(found.withColumnRenamed("id", "mol_id").hint("merge"), "mol_id", "left").select(
        "polymer_id", "mol_id", F.col("nearest").alias("nearest_mol_id"), "similarity")


def molecule_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Per molecule: atoms, bonds, components, diameter, mean path and cycles."""
    g = graph_features(*_molecule_nodes_edges(spark, folder))
    return g.select(F.col("graph_id").alias("mol_id"), F.col("n_nodes").alias("n_atoms"),
                    F.col("n_edges").alias("n_bonds"), "components", "diameter", "mean_path",
                    cycle_count(F.col("n_edges"), F.col("n_nodes"), F.col("components")).alias("cycles"))


def _molecule_nodes_edges(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    nodes = load(spark, folder, "mol_atoms", ["mol_id", "atom_idx"]).select(
        F.col("mol_id").alias("graph_id"), F.col("atom_idx").alias("node"))
    edges = undirected_edges(load(spark, folder, "mol_bonds", ["mol_id", "src_atom", "dst_atom"]),
                             "mol_id", "src_atom", "dst_atom")
    return nodes, edges


def molecule_component_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per molecule: atoms, bonds, components and cycles, without path search."""
    g = graph_components(*_molecule_nodes_edges(spark, folder))
    return g.select(F.col("graph_id").alias("mol_id"), F.col("n_nodes").alias("n_atoms"),
                    F.col("n_edges").alias("n_bonds"), "components",
                    cycle_count(F.col("n_edges"), F.col("n_nodes"), F.col("components")).alias("cycles"))


def molecule_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected pieces of each molecule graph."""
    g = molecule_component_counts(spark, folder)
    return g.select("mol_id", "n_atoms", "n_bonds", "components", (F.col("components") == 1).alias("connected"))


def molecule_cycle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Independent rings of each molecule graph."""
    return molecule_component_counts(spark, folder).select("mol_id", "cycles")


def molecule_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """Longest shortest path in bonds; 0 if disconnected or a single atom."""
    return molecule_graphs(spark, folder).select("mol_id", "diameter")


def molecule_mean_path(spark: SparkSession, folder: str) -> DataFrame:
    """Mean shortest path over ordered atom pairs; 0 if disconnected or a single atom."""
    return molecule_graphs(spark, folder).select("mol_id", "mean_path")


_GRAPH_SQL = """
nodes AS (SELECT DISTINCT mol_id, atom_idx AS node FROM mol_atoms),
edges AS (SELECT DISTINCT b.mol_id, least(src_atom, dst_atom) AS a, greatest(src_atom, dst_atom) AS b
          FROM mol_bonds b WHERE src_atom <> dst_atom
          AND EXISTS (SELECT 1 FROM nodes n WHERE n.mol_id = b.mol_id AND n.node = b.src_atom)
          AND EXISTS (SELECT 1 FROM nodes n WHERE n.mol_id = b.mol_id AND n.node = b.dst_atom)),
arcs AS (SELECT mol_id, a AS s, b AS t FROM edges UNION ALL SELECT mol_id, b, a FROM edges),
sizes AS (SELECT mol_id, count(*) AS n FROM nodes GROUP BY mol_id),
reach AS (
  WITH RECURSIVE r(mol_id, src, dst, d) USING KEY (mol_id, src, dst) AS (
    SELECT mol_id, node, node, 0 FROM nodes
    UNION
    SELECT r.mol_id, r.src, a.t, r.d + 1 FROM r JOIN arcs a ON r.mol_id = a.mol_id AND r.dst = a.s
    LEFT JOIN recurring.r old ON old.mol_id = r.mol_id AND old.src = r.src AND old.dst = a.t
    WHERE old.d IS NULL
  ) SELECT * FROM r),
labels AS (SELECT mol_id, src AS node, min(dst) AS label FROM reach GROUP BY mol_id, src),
g AS (SELECT s.mol_id, s.n AS n_atoms,
        (SELECT count(*) FROM edges e WHERE e.mol_id = s.mol_id) AS n_bonds,
        (SELECT count(DISTINCT label) FROM labels l WHERE l.mol_id = s.mol_id) AS components,
        (SELECT max(d) FROM reach x WHERE x.mol_id = s.mol_id) AS max_d,
        (SELECT sum(d) FROM reach x WHERE x.mol_id = s.mol_id) AS sum_d
      FROM sizes s)"""

MOLECULE_COMPONENTS_SQL = f"""WITH {_GRAPH_SQL}
SELECT mol_id, n_atoms, n_bonds, components, components = 1 AS connected FROM g"""

MOLECULE_CYCLE_COUNT_SQL = f"""WITH {_GRAPH_SQL}
SELECT mol_id, n_bonds - n_atoms + components AS cycles FROM g"""

MOLECULE_DIAMETER_SQL = f"""WITH {_GRAPH_SQL}
SELECT mol_id, CAST(CASE WHEN components = 1 THEN max_d ELSE 0 END AS INTEGER) AS diameter FROM g"""

MOLECULE_MEAN_PATH_SQL = f"""WITH {_GRAPH_SQL}
SELECT mol_id, CASE WHEN components = 1 AND n_atoms > 1 THEN sum_d / (n_atoms * (n_atoms - 1)) ELSE 0.0 END AS mean_path
FROM g"""


def polymer_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per training and test polymer: merged labels, count descriptors and graph features.

    Training rows are those of :func:`polymer_label_merge`. A polymer whose molecule
    is unknown or has no atoms stays, with null features.
    """
    train = merged_labels(spark, folder).withColumn("dataset", F.lit("train"))
    test = keyed_polymers(spark, folder).where(F.col("dataset") == "test").select(
        "dataset", "polymer_id", "mol_id", F.lit("base").alias("origin"), *[F.lit(None).cast("double").alias(t) for t in TARGETS])
    graphs = molecule_graphs(spark, folder).select("mol_id", "n_bonds", "components", (F.col("components") == 1).alias("connected"),
                                                   "diameter", "mean_path", "cycles")
    features = molecule_descriptors(spark, folder).join(graphs, "mol_id")
    return train.unionByName(test).join(features, "mol_id", "left").select(
        "dataset", "polymer_id", "mol_id", "origin", *TARGETS, *DESCRIPTOR_COLUMNS, *graphs.columns[1:])


POLYMER_FEATURE_TABLE_SQL = f"""{_MERGE_CTES},
d AS ({MOLECULE_DESCRIPTORS_SQL}),
s AS (WITH {_GRAPH_SQL}
  SELECT mol_id, n_bonds, components, components = 1 AS connected,
         CAST(CASE WHEN components = 1 THEN max_d ELSE 0 END AS INTEGER) AS diameter,
         CASE WHEN components = 1 AND n_atoms > 1 THEN sum_d / (n_atoms * (n_atoms - 1)) ELSE 0.0 END AS mean_path,
         n_bonds - n_atoms + components AS cycles FROM g),
r AS (SELECT 'train' AS dataset, polymer_id, mol_id, origin, tg, ffv, tc, density, rg FROM t4
  UNION ALL
  SELECT 'test', p.polymer_id, a.mol_id, 'base', NULL, NULL, NULL, NULL, NULL
  FROM polymers p LEFT JOIN mol_aliases a ON p.smiles = a.alias WHERE p.dataset = 'test')
SELECT r.*, d.* EXCLUDE (mol_id), s.* EXCLUDE (mol_id)
FROM r LEFT JOIN d ON r.mol_id = d.mol_id LEFT JOIN s ON r.mol_id = s.mol_id
"""


def constant_features(df: DataFrame, features: list[str], targets: list[str]) -> DataFrame:
    """Per target, features with exactly one distinct non-null value among the
    rows labelled for it, from one aggregate pass."""
    aggs, entries = [], []
    for i, t in enumerate(targets):
        for j, f in enumerate(features):
            v = F.when(F.col(t).isNotNull(), F.col(f))
            aggs += [F.min(v).alias(f"lo_{i}_{j}"), F.max(v).alias(f"hi_{i}_{j}")]
            entries.append(F.struct(F.lit(t).alias("target"), F.lit(f).alias("feature"),
                                    (F.col(f"lo_{i}_{j}") == F.col(f"hi_{i}_{j}")).alias("constant")))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*entries))).where(F.col("constant")).select("target", "feature")


def constant_polymer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, descriptors that carry no information among its labelled training polymers."""
    p = _train(keyed_polymers(spark, folder)).where(F.col("mol_id").isNotNull())
    joined = p.join(molecule_descriptors(spark, folder), "mol_id")
    return constant_features(joined, DESCRIPTOR_COLUMNS, TARGETS)


CONSTANT_POLYMER_FEATURES_SQL = f"""
WITH j AS (SELECT p.*, d.* EXCLUDE (mol_id) FROM polymers p JOIN mol_aliases a ON p.smiles = a.alias
           JOIN ({MOLECULE_DESCRIPTORS_SQL}) d ON a.mol_id = d.mol_id WHERE p.dataset = 'train')
""" + "UNION ALL\n".join(
    f"SELECT '{t}' AS target, '{f}' AS feature FROM j WHERE {t} IS NOT NULL HAVING count(DISTINCT {f}) = 1\n"
    for t in TARGETS for f in DESCRIPTOR_COLUMNS)


def fold_assignment(spark: SparkSession, folder: str, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Five seeded, disjoint folds over the training polymers (sizes differ by at most one)."""
    p = _train(polymers(spark, folder, ["polymer_id", "dataset"]))
    return assign_folds(p, "polymer_id", k, seed).select("polymer_id", "fold")


FOLD_ASSIGNMENT_SQL = """
WITH h AS (SELECT polymer_id, ('0x' || substr(md5('42:' || polymer_id::VARCHAR), 1, 15))::BIGINT AS hv
           FROM polymers WHERE dataset = 'train')
SELECT polymer_id, CAST((row_number() OVER (ORDER BY hv, polymer_id) - 1) % 5 AS INTEGER) AS fold FROM h
"""
