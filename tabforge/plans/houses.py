"""House prices: outlier rule, null profile, fills, categorical codes,
baselines, quantile tables and the price model.

Training rows (``dataset = 'train'``, with ``sale_price``) and test rows sit in
one table. Fill statistics are learned on training rows; category
vocabularies span both, so codes agree between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.numeric import log_transform
from tabforge.operators import profile
from tabforge.operators.columns import columns_of_type, filter_outliers, q
from tabforge.operators.encode import build_vocabulary, encode_long
from tabforge.operators.impute import fill_constant, fill_group_statistic, fill_statistic
from tabforge.operators.metrics import mae_expr, rmsle_expr
from tabforge.operators.ordering import row_index
from tabforge.operators.quantiles import exact_median
from tabforge.plans.common import load, pair_correlation_sql

# Categories whose absence means "has none": null becomes the text 'None'.
NONE_FILL = ["pool_qc", "misc_feature", "alley", "fence", "fireplace_qu", "garage_type", "garage_finish",
             "garage_qual", "garage_cond", "bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1",
             "bsmt_fin_type2", "mas_vnr_type"]
# Quantities whose absence means zero.
ZERO_FILL = ["garage_yr_blt", "garage_area", "garage_cars", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf",
             "total_bsmt_sf", "bsmt_full_bath", "bsmt_half_bath", "mas_vnr_area"]
# Home functionality assumed when unrecorded ("typical").
FUNCTIONAL_DEFAULT = "Typ"
# Categories filled with their most frequent training value.
MODE_FILL = ["ms_zoning", "electrical", "kitchen_qual", "exterior1st", "exterior2nd", "sale_type"]
# Integer-coded fields that are categories, not quantities.
CODED_AS_INT = ["ms_sub_class", "overall_cond", "yr_sold", "mo_sold"]
# Outlier rule: a huge living area sold at an ordinary price.
OUTLIER_MAX_AREA = 4000
OUTLIER_MIN_PRICE = 300000
# A column is dropped when at least this share (percent) of its values is null.
SPARSE_NULL_PCT = 99.9
# Absolute correlation above which the later of two features is redundant.
REDUNDANT_CORR = 0.95
# Numeric house columns in table order, excluding the key and the label.
NUMERIC_FEATURES = ["ms_sub_class", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built",
                    "mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf",
                    "first_flr_sf", "second_flr_sf", "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath",
                    "garage_yr_blt", "garage_cars", "garage_area", "mo_sold", "yr_sold"]


def houses(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, folder, "houses", columns)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


def constant_fills() -> dict:
    fills = {c: "None" for c in NONE_FILL}
    fills.update({c: 0 for c in ZERO_FILL})
    fills["functional"] = FUNCTIONAL_DEFAULT
    return fills


def drop_outliers(df: DataFrame) -> DataFrame:
    """Training rows must pass the outlier rule; test rows are all kept."""
    keep = (F.col("gr_liv_area") < OUTLIER_MAX_AREA) | (F.col("sale_price") > OUTLIER_MIN_PRICE)
    return filter_outliers(df, keep, scope=F.col("dataset") == "train")


def house_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Houses left after dropping training rows with a huge area but an ordinary price."""
    h = houses(spark, folder, ["house_id", "dataset", "gr_liv_area", "sale_price"])
    return drop_outliers(h)


HOUSE_OUTLIER_FILTER_SQL = """
SELECT house_id, dataset, gr_liv_area, sale_price FROM houses
WHERE dataset <> 'train' OR coalesce(gr_liv_area < 4000 OR sale_price > 300000, false)
"""


def dense_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free 0-based numbers of the kept training houses in house_id order."""
    kept = _train(house_outlier_filter(spark, folder))
    return row_index(kept.select("house_id"), ["house_id"], name="row_index")


DENSE_ROW_NUMBERS_SQL = """
SELECT house_id, row_number() OVER (ORDER BY house_id) - 1 AS row_index FROM houses
WHERE dataset = 'train' AND coalesce(gr_liv_area < 4000 OR sale_price > 300000, false)
"""


def house_constant_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Null means 'none': fixed constants for absent pools, basements, garages, ..."""
    fills = constant_fills()
    h = houses(spark, folder, ["house_id"] + list(fills))
    return fill_constant(h, fills).select("house_id", *NONE_FILL, *ZERO_FILL, "functional")


HOUSE_CONSTANT_FILL_SQL = ("SELECT house_id, "
                           + ", ".join(f"coalesce({c}, 'None') AS {c}" for c in NONE_FILL) + ", "
                           + ", ".join(f"coalesce({c}, 0)::DOUBLE AS {c}" for c in ZERO_FILL)
                           + ", coalesce(functional, 'Typ') AS functional FROM houses")


def house_mode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Null categories take their most frequent training value (ties: smallest)."""
    h = houses(spark, folder, ["house_id", "dataset"] + MODE_FILL)
    return fill_statistic(h, MODE_FILL, "mode", fit_on=_train(h)).select("house_id", *MODE_FILL)


HOUSE_MODE_FILL_SQL = "WITH " + ",\n".join(
    f"m_{c} AS (SELECT {c} AS v FROM houses WHERE dataset = 'train' AND {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)" for c in MODE_FILL) + "\nSELECT house_id, " + ", ".join(
    f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" for c in MODE_FILL) + " FROM houses"


def frontage_by_neighborhood_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Null lot frontage takes the exact median frontage of its neighbourhood's training houses."""
    h = houses(spark, folder, ["house_id", "dataset", "neighborhood", "lot_frontage"])
    filled = fill_group_statistic(h, "lot_frontage", ["neighborhood"], "median", fit_on=_train(h))
    return filled.select("house_id", "neighborhood", "lot_frontage")


FRONTAGE_BY_NEIGHBORHOOD_FILL_SQL = """
WITH m AS (SELECT neighborhood, median(lot_frontage) AS med FROM houses
           WHERE dataset = 'train' AND neighborhood IS NOT NULL GROUP BY neighborhood)
SELECT h.house_id, h.neighborhood, coalesce(h.lot_frontage, m.med) AS lot_frontage
FROM houses h LEFT JOIN m ON h.neighborhood = m.neighborhood
"""


def approx_frontage_median_fill(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """As the exact fill, but from a bounded-memory median sketch per neighbourhood
    (rank error within 1 %), for neighbourhoods too large to sort."""
    h = houses(spark, folder, ["house_id", "dataset", "neighborhood", "lot_frontage"])
    filled = fill_group_statistic(h, "lot_frontage", ["neighborhood"], "approx_median",
                                  fit_on=_train(h), accuracy=accuracy)
    return filled.select("house_id", "neighborhood", "lot_frontage")


def house_codes_as_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Integer-coded fields as their decimal text."""
    h = houses(spark, folder, ["house_id"] + CODED_AS_INT)
    return h.select("house_id", *[F.col(c).cast("string").alias(c) for c in CODED_AS_INT])


HOUSE_CODES_AS_CATEGORIES_SQL = ("SELECT house_id, " + ", ".join(f"{c}::VARCHAR AS {c}" for c in CODED_AS_INT)
                                 + " FROM houses")


def category_columns(df: DataFrame) -> list[str]:
    """Text columns except ``dataset``, then the integer-coded categories."""
    return columns_of_type(df, "string", exclude=("dataset",)) + CODED_AS_INT


def _categories_filled(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    h = houses(spark, folder)
    cols = category_columns(h)
    fills = {c: v for c, v in constant_fills().items() if c in cols}
    h = fill_constant(h, fills)
    return h.select("house_id", *[q(c).cast("string").alias(c) for c in cols]), cols


def house_category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Shared codes of every category column, over training and test rows together."""
    h, cols = _categories_filled(spark, folder)
    return build_vocabulary(h, cols).select("column_name", "value", "code")


_CATEGORY_TEXT = ["ms_zoning", "street", "alley", "lot_shape", "utilities", "land_slope", "neighborhood",
                  "exterior1st", "exterior2nd", "mas_vnr_type", "exter_qual", "exter_cond", "bsmt_qual",
                  "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1", "bsmt_fin_type2", "heating_qc", "central_air",
                  "electrical", "kitchen_qual", "functional", "fireplace_qu", "garage_type", "garage_finish",
                  "garage_qual", "garage_cond", "paved_drive", "pool_qc", "fence", "misc_feature", "sale_type"]


def _filled_value_sql(c: str) -> str:
    fills = constant_fills()
    if c in CODED_AS_INT:
        return f"{c}::VARCHAR"
    if c in fills:
        return f"coalesce({c}, '{fills[c]}')"
    return c


_CATEGORY_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT house_id, '{c}' AS column_name, {_filled_value_sql(c)} AS value FROM houses"
    for c in _CATEGORY_TEXT + CODED_AS_INT)

HOUSE_CATEGORY_VOCABULARY_SQL = f"""
WITH long AS ({_CATEGORY_LONG_SQL}),
d AS (SELECT DISTINCT column_name, value FROM long WHERE value IS NOT NULL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM d
"""


def house_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Long form (house, column, value, code) with the shared codes."""
    h, cols = _categories_filled(spark, folder)
    vocabulary = build_vocabulary(h, cols)
    return encode_long(h, "house_id", cols, vocabulary)


HOUSE_CATEGORY_CODES_SQL = f"""
WITH long AS ({_CATEGORY_LONG_SQL}),
d AS (SELECT DISTINCT column_name, value FROM long WHERE value IS NOT NULL),
v AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
      FROM d)
SELECT l.house_id, l.column_name, l.value, v.code
FROM long l LEFT JOIN v ON l.column_name = v.column_name AND l.value = v.value
"""


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of every house column."""
    return profile.null_profile(houses(spark, folder))


def _null_profile_sql(cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM houses" for c in cols)


_ALL_COLUMNS = (["house_id", "dataset", "sale_price", "ms_sub_class", "ms_zoning", "lot_frontage", "lot_area",
                 "street", "alley", "lot_shape", "utilities", "land_slope", "neighborhood", "overall_qual",
                 "overall_cond", "year_built", "exterior1st", "exterior2nd", "mas_vnr_type", "mas_vnr_area",
                 "exter_qual", "exter_cond", "bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1",
                 "bsmt_fin_sf1", "bsmt_fin_type2", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf", "heating_qc",
                 "central_air", "electrical", "first_flr_sf", "second_flr_sf", "gr_liv_area", "bsmt_full_bath",
                 "bsmt_half_bath", "kitchen_qual", "functional", "fireplace_qu", "garage_type", "garage_yr_blt",
                 "garage_finish", "garage_cars", "garage_area", "garage_qual", "garage_cond", "paved_drive",
                 "pool_qc", "fence", "misc_feature", "mo_sold", "yr_sold", "sale_type"])

COLUMN_NULL_PROFILE_SQL = _null_profile_sql(_ALL_COLUMNS)


def sparse_columns(df: DataFrame, exclude: tuple = ("house_id", "dataset", "sale_price")) -> DataFrame:
    cols = [c for c in df.columns if c not in exclude]
    prof = profile.null_profile(df, cols)
    return prof.select("column_name", "null_pct", (F.col("null_pct") >= SPARSE_NULL_PCT).alias("dropped"))


def sparse_house_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that are at least 99.9 % null over all rows, to be dropped from both splits."""
    return sparse_columns(houses(spark, folder))


SPARSE_HOUSE_COLUMNS_SQL = f"""
SELECT column_name, null_pct, null_pct >= 99.9 AS dropped FROM (
{_null_profile_sql([c for c in _ALL_COLUMNS if c not in ("house_id", "dataset", "sale_price")])})
"""


def correlated_house_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of numeric features correlated above 0.95 on training rows; the later one is redundant."""
    h = houses(spark, folder)
    cols = columns_of_type(h, "numeric", exclude=("house_id", "sale_price"))
    pairs = profile.correlation_pairs(_train(h), cols, names=("feature_a", "feature_b"))
    return pairs.where(F.abs(F.col("corr")) > REDUNDANT_CORR).select("feature_a", "feature_b", "corr")


CORRELATED_HOUSE_FEATURES_SQL = ("SELECT * FROM (\n"
                                 + pair_correlation_sql("houses", NUMERIC_FEATURES, "dataset = 'train'",
                                                        names=("feature_a", "feature_b"), with_n=False)
                                 + "\n) WHERE abs(corr) > 0.95")


def log_price_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Sale price on the log(1+x) scale and back; one switch picks the direction."""
    h = houses(spark, folder, ["house_id", "sale_price"])
    logged = h.withColumn("log_price", log_transform(F.col("sale_price")))
    return logged.withColumn("back", log_transform(F.col("log_price"), inverse=True))


LOG_PRICE_ROUND_TRIP_SQL = """
SELECT house_id, sale_price, lp AS log_price, exp(lp) - 1 AS back
FROM (SELECT house_id, sale_price, CASE WHEN sale_price > -1 THEN ln(1 + sale_price) END AS lp FROM houses)
"""


def neighborhood_median_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RMSLE and MAE of predicting a training house's price by its neighbourhood median;
    the row with neighborhood null scores all houses together."""
    h = _train(houses(spark, folder, ["house_id", "dataset", "neighborhood", "sale_price"]))
    h = h.where(F.col("sale_price").isNotNull())
    medians = exact_median(h, "sale_price", ["neighborhood"]).select("neighborhood", F.col("median").alias("p"))
    scored = h.join(medians, h["neighborhood"].eqNullSafe(medians["neighborhood"])).drop(medians["neighborhood"])
    y, p = F.col("sale_price"), F.col("p")
    return scored.rollup("neighborhood").agg(F.count(F.lit(1)).alias("n"), rmsle_expr(y, p).alias("rmsle"),
                                             mae_expr(y, p).alias("mae"))


NEIGHBORHOOD_MEDIAN_SCORES_SQL = """
WITH r AS (SELECT neighborhood, sale_price FROM houses WHERE dataset = 'train' AND sale_price IS NOT NULL),
m AS (SELECT neighborhood, median(sale_price) AS p FROM r GROUP BY neighborhood),
s AS (SELECT r.neighborhood, r.sale_price AS y, m.p FROM r JOIN m ON r.neighborhood IS NOT DISTINCT FROM m.neighborhood)
SELECT neighborhood, count(*) AS n,
       sqrt(avg(CASE WHEN y > -1 AND p > -1 THEN pow(ln(1 + p) - ln(1 + y), 2) END)) AS rmsle,
       avg(abs(y - p)) AS mae
FROM s GROUP BY ROLLUP (neighborhood)
"""

# Probabilities of the quantile table: 0.01, 0.02, ..., 0.99.
QQ_PROBS = [round(i / 100, 2) for i in range(1, 100)]


def price_qq_table(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of sale price, raw and on the log(1+x) scale, against normal quantiles."""
    h = _train(houses(spark, folder, ["dataset", "sale_price"])).where(F.col("sale_price").isNotNull())
    return profile.quantile_table(h, {"sample_q": F.col("sale_price"),
                                      "log_q": log_transform(F.col("sale_price"))}, QQ_PROBS)


def _qq_sql() -> str:
    from statistics import NormalDist
    nd = NormalDist()
    values = ", ".join(f"({p}::DOUBLE, {nd.inv_cdf(p)!r}::DOUBLE, {i + 1})" for i, p in enumerate(QQ_PROBS))
    plist = ", ".join(f"{p}::DOUBLE" for p in QQ_PROBS)
    return f"""
WITH r AS (SELECT sale_price AS y, CASE WHEN sale_price > -1 THEN ln(1 + sale_price) END AS ly
           FROM houses WHERE dataset = 'train' AND sale_price IS NOT NULL),
qs AS (SELECT quantile_cont(y, [{plist}]) AS sq, quantile_cont(ly, [{plist}]) AS lq FROM r),
g(p, normal_q, i) AS (VALUES {values})
SELECT g.p, g.normal_q, qs.sq[g.i] AS sample_q, qs.lq[g.i] AS log_q FROM g CROSS JOIN qs
"""


PRICE_QQ_TABLE_SQL = _qq_sql()


# --- price model -------------------------------------------------------------

PRICE_SPLIT_SEED = 0


def price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows: outliers dropped from training rows, sparse columns and
    ``utilities`` dropped, gaps filled from training statistics, total floor
    area added, categories coded over both splits, 70/30 fit/holdout split of
    training rows, and the assembled vector."""
    from tabforge.operators.models import assemble_features
    from tabforge.operators.split import holdout_split
    h = drop_outliers(houses(spark, folder))
    # One row per column of the table: a bounded list for the driver.
    dropped = [r["column_name"] for r in sparse_columns(houses(spark, folder)).where("dropped").collect()]
    h = h.drop(*(["utilities"] + dropped))
    train = _train(h)
    h = fill_constant(h, {c: v for c, v in constant_fills().items() if c in h.columns})
    h = fill_group_statistic(h, "lot_frontage", ["neighborhood"], "median", fit_on=_train(h))
    modes = [c for c in MODE_FILL if c in h.columns]
    h = fill_statistic(h, modes, "mode", fit_on=_train(h))
    h = h.withColumn("total_sf", F.col("total_bsmt_sf") + F.col("first_flr_sf") + F.col("second_flr_sf"))
    cats = [c for c in category_columns(h)]
    texts = h.select("house_id", *[q(c).cast("string").alias(c) for c in cats])
    vocabulary = house_category_vocabulary(spark, folder)
    coded = encode_long(texts, "house_id", cats, vocabulary).groupBy("house_id").pivot("column_name", cats) \
        .agg(F.first("code"))
    coded = coded.select("house_id", *[F.col(c).alias(f"{c}_code") for c in cats])
    numeric = [c for c in columns_of_type(h, "numeric", exclude=("house_id", "sale_price")) if c not in cats]
    rows = h.select("house_id", "dataset", "sale_price", *numeric).join(coded, "house_id")
    features = numeric + [f"{c}_code" for c in cats]
    fit_side = holdout_split(rows.where(F.col("dataset") == "train"), "house_id", 0.3, PRICE_SPLIT_SEED)
    test = rows.where(F.col("dataset") != "train").withColumn("split", F.lit("test"))
    del train
    out = assemble_features(fit_side.unionByName(test), features)
    return out.withColumn("label", F.col("sale_price"))


def price_model(spark: SparkSession, folder: str, rows: DataFrame | None = None, max_iter: int = 100,
                step: float = 0.1):
    """Squared-loss boosted trees (100 rounds, rate 0.1) on the fit side; saved and reused."""
    from tabforge.operators.models import model_path
    from tabforge.operators.trees import TreeSettings, fit_trees, saved_trees
    path = model_path(spark, "house_price", folder, max_iter, step, PRICE_SPLIT_SEED)

    def fit():
        known = price_rows(spark, folder) if rows is None else rows
        return fit_trees(known.where(F.col("split") == "fit"), TreeSettings(False, max_iter, step))

    return saved_trees(spark, path, fit)


def house_price_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSLE of the price model (with out-of-domain rows counted),
    beside the RMSLE of predicting the training median price."""
    from tabforge.operators.metrics import rmsle_report_columns
    rows = price_rows(spark, folder).persist()
    model = price_model(spark, folder, rows)
    held = model.transform(rows.where((F.col("split") == "holdout") & F.col("sale_price").isNotNull()))
    median = exact_median(rows.where(F.col("split") == "fit"), "sale_price").first()["median"]
    held = held.withColumn("__med", F.lit(median).cast("double"))
    return held.agg(*[c.alias(n) for n, c in rmsle_report_columns("sale_price", "prediction").items()],
                    rmsle_expr(F.col("sale_price"), F.col("__med")).alias("median_rmsle"))


def house_price_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out actual and predicted sale price per house, with residuals and
    the shared axis limits of the actual-against-predicted plot."""
    rows = price_rows(spark, folder).persist()
    model = price_model(spark, folder, rows)
    held = model.transform(rows.where((F.col("split") == "holdout") & F.col("sale_price").isNotNull()))
    scored = held.select("house_id", F.col("sale_price").cast("double").alias("actual"),
                         F.col("prediction").alias("predicted"))
    return profile.with_axis_limits(scored).withColumn("residual", F.col("actual") - F.col("predicted"))


def house_price_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predicted sale price of every test house, written as a header CSV."""
    from tabforge.sources.csv import written_csv
    from tabforge.workspace import fresh_path
    rows = price_rows(spark, folder)
    model = price_model(spark, folder, rows)
    pred = model.transform(rows.where(F.col("split") == "test")).select(
        "house_id", F.col("prediction").alias("sale_price"))
    return written_csv(pred, output or fresh_path(spark, "price_submission"))
