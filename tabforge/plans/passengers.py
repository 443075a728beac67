"""Passenger survival: parsing, gap filling, encoding, profiles and the
survival model.

The passengers table holds training rows (with the 0/1 ``survived`` label)
and test rows (label null) side by side, told apart by ``dataset``. Fill
statistics are learned on training rows and applied to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.numeric import log_transform
from tabforge.functions.text import extract_title, first_letter, token_prefix
from tabforge.operators import profile
from tabforge.operators.encode import build_vocabulary, encode_columns
from tabforge.operators.impute import fill_group_statistic, fill_statistic
from tabforge.operators.split import holdout_split as seeded_holdout
from tabforge.plans.common import load, pair_correlation_sql

NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
TEXT_COLUMNS = ["dataset", "name", "sex", "ticket", "cabin", "embarked"]
# Fixed code of each sex.
SEX_CODES = {"male": 0, "female": 1}
# Port assumed for passengers whose port of embarkation is unknown.
DEFAULT_PORT = "S"
# Deck letter for an unknown or empty cabin.
DEFAULT_DECK = "X"


def passengers(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, folder, "passengers", columns)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


# --- parsing -----------------------------------------------------------------

def passenger_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Honorific of each passenger, parsed from the name."""
    p = passengers(spark, folder, ["passenger_id", "name"])
    return p.select("passenger_id", extract_title(F.col("name")).alias("title"))


PASSENGER_TITLES_SQL = """
SELECT passenger_id,
       CASE WHEN strpos(name, ',') > 0 THEN
         trim(split_part(split_part(substr(name, strpos(name, ',') + 1), ',', 1), '.', 1), ' ' || chr(9))
       END AS title
FROM passengers
"""


def cabin_decks(spark: SparkSession, folder: str) -> DataFrame:
    """Deck letter of each cabin; unknown or empty cabins get the default deck."""
    p = passengers(spark, folder, ["passenger_id", "cabin"])
    return p.select("passenger_id", first_letter(F.col("cabin"), DEFAULT_DECK).alias("deck"))


CABIN_DECKS_SQL = """
SELECT passenger_id, CASE WHEN cabin IS NULL OR cabin = '' THEN 'X' ELSE substr(cabin, 1, 1) END AS deck
FROM passengers
"""


def ticket_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket prefix: punctuation '.' and '/' removed, text before the first space."""
    p = passengers(spark, folder, ["passenger_id", "ticket"])
    return p.select("passenger_id", token_prefix(F.col("ticket")).alias("ticket_prefix"))


TICKET_PREFIXES_SQL = """
SELECT passenger_id, split_part(replace(replace(ticket, '.', ''), '/', ''), ' ', 1) AS ticket_prefix
FROM passengers
"""


# --- gap filling -------------------------------------------------------------

def fare_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing fares take the exact median fare of training passengers."""
    p = passengers(spark, folder, ["passenger_id", "dataset", "fare"])
    return fill_statistic(p, ["fare"], "median", fit_on=_train(p)).select("passenger_id", "fare")


FARE_MEDIAN_FILL_SQL = """
SELECT passenger_id,
       coalesce(fare, (SELECT median(fare) FROM passengers WHERE dataset = 'train')) AS fare
FROM passengers
"""


def _with_title(p: DataFrame) -> DataFrame:
    return p.withColumn("title", extract_title(F.col("name")))


def age_by_title_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages take the mean training age of passengers with the same title."""
    p = _with_title(passengers(spark, folder, ["passenger_id", "dataset", "name", "age"]))
    filled = fill_group_statistic(p, "age", ["title"], "mean", fit_on=_train(p))
    return filled.select("passenger_id", "title", "age")


_TITLES_CTE = """
titled AS (
  SELECT *, CASE WHEN strpos(name, ',') > 0 THEN
      trim(split_part(split_part(substr(name, strpos(name, ',') + 1), ',', 1), '.', 1), ' ' || chr(9))
    END AS title
  FROM passengers
),
title_age AS (
  SELECT title, avg(age) AS mean_age FROM titled
  WHERE dataset = 'train' AND title IS NOT NULL GROUP BY title
)"""

AGE_BY_TITLE_FILL_SQL = f"""
WITH {_TITLES_CTE}
SELECT t.passenger_id, t.title, coalesce(t.age, a.mean_age) AS age
FROM titled t LEFT JOIN title_age a ON t.title = a.title
"""


# --- feature table -----------------------------------------------------------

def feature_columns(p: DataFrame, fit_on: DataFrame | None = None, vocab_on: DataFrame | None = None) -> DataFrame:
    """All-numeric passenger features.

    Fill statistics come from ``fit_on`` and codes from ``vocab_on``
    (default: every row for codes, training rows for fills).
    """
    p = _with_title(p).withColumns({
        "deck": first_letter(F.col("cabin"), DEFAULT_DECK),
        "port": F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)),
        "ticket_prefix": token_prefix(F.col("ticket")),
    })
    fit_on = _train(p) if fit_on is None else fit_on
    vocab_on = p if vocab_on is None else vocab_on
    filled = fill_group_statistic(p, "age", ["title"], "mean", fit_on=fit_on)
    filled = fill_statistic(filled, ["fare"], "median", fit_on=fit_on)
    vocabulary = build_vocabulary(vocab_on, ["title", "deck", "port", "ticket_prefix"])
    coded = encode_columns(filled, {"title": "title_code", "deck": "deck_code", "port": "port_code",
                                    "ticket_prefix": "ticket_code"}, vocabulary)
    sex_code = F.when(F.col("sex") == "male", 0).when(F.col("sex") == "female", 1)
    return coded.select(
        "passenger_id", "dataset", "survived", "pclass",
        sex_code.cast("int").alias("sex_code"),
        "age",
        log_transform(F.col("fare")).alias("fare_log"),
        (F.col("sibsp") + F.col("parch") + 1).cast("int").alias("family_size"),
        "title_code", "deck_code", "port_code", "ticket_code")


def passenger_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every passenger as numeric features: fills from training rows, codes over all rows."""
    p = passengers(spark, folder)
    train = _with_title(_train(p))
    return feature_columns(p, fit_on=train)


PASSENGER_FEATURE_TABLE_SQL = f"""
WITH {_TITLES_CTE},
med AS (SELECT median(fare) AS m FROM passengers WHERE dataset = 'train'),
f AS (
  SELECT t.*, coalesce(t.age, a.mean_age) AS age_f,
         CASE WHEN cabin IS NULL OR cabin = '' THEN 'X' ELSE substr(cabin, 1, 1) END AS deck,
         coalesce(embarked, 'S') AS port,
         split_part(replace(replace(ticket, '.', ''), '/', ''), ' ', 1) AS ticket_prefix
  FROM titled t LEFT JOIN title_age a ON t.title = a.title
),
v_title AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT title AS v FROM f WHERE title IS NOT NULL)),
v_deck AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT deck AS v FROM f)),
v_port AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT port AS v FROM f)),
v_ticket AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT ticket_prefix AS v FROM f WHERE ticket_prefix IS NOT NULL))
SELECT f.passenger_id, f.dataset, f.survived, f.pclass,
       CAST(CASE f.sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS INTEGER) AS sex_code,
       f.age_f AS age,
       ln(1 + coalesce(f.fare, (SELECT m FROM med))) AS fare_log,
       CAST(f.sibsp + f.parch + 1 AS INTEGER) AS family_size,
       CAST(vt.code AS INTEGER) AS title_code, CAST(vd.code AS INTEGER) AS deck_code,
       CAST(vp.code AS INTEGER) AS port_code, CAST(vk.code AS INTEGER) AS ticket_code
FROM f
LEFT JOIN v_title vt ON f.title = vt.v
LEFT JOIN v_deck vd ON f.deck = vd.v
LEFT JOIN v_port vp ON f.port = vp.v
LEFT JOIN v_ticket vk ON f.ticket_prefix = vk.v
"""


# --- profiles ----------------------------------------------------------------

def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample deviation, extremes and quartiles of each numeric column."""
    p = passengers(spark, folder, NUMERIC_COLUMNS)
    return profile.describe_numeric(p, NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM passengers"""
    for c in NUMERIC_COLUMNS)


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, distinct count, most frequent value and its count of each text column."""
    p = passengers(spark, folder, TEXT_COLUMNS)
    return profile.describe_categorical(p, TEXT_COLUMNS)


CATEGORICAL_SUMMARY_SQL = """
WITH long AS (
""" + "\nUNION ALL\n".join(f"  SELECT '{c}' AS column_name, {c} AS value FROM passengers WHERE {c} IS NOT NULL"
                           for c in TEXT_COLUMNS) + """
), counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS distinct,
       arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM counts GROUP BY column_name
"""


def class_by_port_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per class and port; an unknown port is its own group."""
    p = passengers(spark, folder, ["pclass", "embarked"])
    return p.groupBy("pclass", "embarked").agg(F.count(F.lit(1)).alias("n"))


CLASS_BY_PORT_COUNTS_SQL = "SELECT pclass, embarked, count(*) AS n FROM passengers GROUP BY ALL"


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric columns on training rows."""
    p = _train(passengers(spark, folder, ["dataset"] + NUMERIC_COLUMNS))
    return profile.correlation_pairs(p, NUMERIC_COLUMNS)


FEATURE_CORRELATIONS_SQL = pair_correlation_sql("passengers", NUMERIC_COLUMNS, "dataset = 'train'")


def fare_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width fare histogram of training passengers per survival outcome."""
    p = _train(passengers(spark, folder, ["dataset", "survived", "fare"])).where(F.col("fare").isNotNull())
    return profile.histogram(p, "fare", bins, "survived")


FARE_HISTOGRAM_SQL = """
WITH r AS (SELECT survived, fare FROM passengers WHERE dataset = 'train' AND fare IS NOT NULL),
rng AS (SELECT min(fare) AS lo, max(fare) AS hi, (max(fare) - min(fare)) / 20.0::DOUBLE AS w FROM r),
b AS (SELECT r.survived, CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((fare - lo) / w) AS INTEGER) + 1, 20) END AS bin
      FROM r, rng),
g AS (SELECT survived, count(*) AS gn FROM r GROUP BY survived),
grid AS (SELECT g.survived, g.gn, s.bin::INTEGER AS bin FROM g, range(1, 21) s(bin)),
c AS (SELECT survived, bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT grid.survived, grid.bin, lo + (grid.bin - 1) * w AS lower, lo + grid.bin * w AS upper,
       coalesce(cnt, 0)::BIGINT AS count,
       CASE WHEN w > 0 THEN coalesce(cnt, 0) / (gn * w) END AS density
FROM grid CROSS JOIN rng
LEFT JOIN c ON grid.survived IS NOT DISTINCT FROM c.survived AND grid.bin = c.bin
"""

def fare_log_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ln(1 + fare) per survival outcome.

    Fares are heavily right-skewed; the log view spreads the many cheap
    tickets over several bins instead of piling them into the first one.
    """
    p = _train(passengers(spark, folder, ["dataset", "survived", "fare"])).where(F.col("fare").isNotNull())
    p = p.withColumn("log_fare", F.log(F.col("fare").cast("double") + 1.0))
    return profile.histogram(p.where(F.col("log_fare").isNotNull()), "log_fare", bins, "survived")


FARE_LOG_HISTOGRAM_SQL = """
WITH r AS (SELECT survived, ln(1.0 + fare::DOUBLE) AS x FROM passengers
           WHERE dataset = 'train' AND fare IS NOT NULL AND fare > -1),
rng AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0::DOUBLE AS w FROM r),
b AS (SELECT r.survived, CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 20) END AS bin
      FROM r, rng),
g AS (SELECT survived, count(*) AS gn FROM r GROUP BY survived),
grid AS (SELECT g.survived, g.gn, s.bin::INTEGER AS bin FROM g, range(1, 21) s(bin)),
c AS (SELECT survived, bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT grid.survived, grid.bin, lo + (grid.bin - 1) * w AS lower, lo + grid.bin * w AS upper,
       coalesce(cnt, 0)::BIGINT AS count,
       CASE WHEN w > 0 THEN coalesce(cnt, 0) / (gn * w) END AS density
FROM grid CROSS JOIN rng
LEFT JOIN c ON grid.survived IS NOT DISTINCT FROM c.survived AND grid.bin = c.bin
"""

# Grid of the age density: 101 points from 0 to 80 years.
AGE_GRID = [i * 0.8 for i in range(101)]


def age_density_by_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of training ages per survival outcome."""
    p = _train(passengers(spark, folder, ["dataset", "survived", "age"]))
    p = p.where(F.col("age").isNotNull() & F.col("survived").isNotNull())
    return profile.kernel_density(p, "age", "survived", AGE_GRID)


AGE_DENSITY_BY_SURVIVAL_SQL = """
WITH r AS (SELECT survived, age FROM passengers WHERE dataset = 'train' AND age IS NOT NULL AND survived IS NOT NULL),
s AS (SELECT survived, count(*) AS n, stddev_samp(age) AS sd,
             stddev_samp(age) * pow(count(*)::DOUBLE, -0.2) AS h FROM r GROUP BY survived),
grid AS (SELECT i * 0.8::DOUBLE AS x FROM range(0, 101) t(i))
SELECT s.survived, grid.x,
       CASE WHEN n >= 2 AND sd > 0 THEN avg(exp(-pow((grid.x - r.age) / h, 2) / 2)) / (h * sqrt(2 * pi())) END AS density
FROM s JOIN r ON s.survived = r.survived CROSS JOIN grid
GROUP BY s.survived, grid.x, n, sd, h
"""


def fare_box_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of fare per class."""
    p = passengers(spark, folder, ["pclass", "fare"]).where(F.col("fare").isNotNull())
    return profile.box_stats(p, "fare", "pclass")


FARE_BOX_STATS_BY_CLASS_SQL = """
WITH r AS (SELECT pclass, fare FROM passengers WHERE fare IS NOT NULL),
qs AS (SELECT pclass, count(*) AS n, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median,
              quantile_cont(fare, 0.75) AS q3 FROM r GROUP BY pclass),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qs)
SELECT f.pclass, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN r.fare >= lo THEN r.fare END) AS low_whisker,
       max(CASE WHEN r.fare <= hi THEN r.fare END) AS high_whisker,
       count(*) FILTER (WHERE r.fare < lo OR r.fare > hi) AS outliers
FROM f JOIN r ON f.pclass = r.pclass
GROUP BY f.pclass, f.n, f.q1, f.median, f.q3
"""


def survival_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate with a 95 % normal interval per class and sex."""
    p = _train(passengers(spark, folder, ["dataset", "pclass", "sex", "survived"]))
    p = p.where(F.col("survived").isNotNull())
    return profile.target_rate(p, ["pclass", "sex"], "survived")


SURVIVAL_RATE_BY_GROUP_SQL = """
SELECT pclass, sex, count(*) AS n, avg(survived::DOUBLE) AS rate,
       avg(survived::DOUBLE) - 1.96 * stddev_samp(survived::DOUBLE) / sqrt(count(*)) AS lower,
       avg(survived::DOUBLE) + 1.96 * stddev_samp(survived::DOUBLE) / sqrt(count(*)) AS upper
FROM passengers WHERE dataset = 'train' AND survived IS NOT NULL GROUP BY ALL
"""


def survival_rate_by_family_size(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate with a 95 % normal interval per family size.

    Family size is siblings/spouses + parents/children + the passenger; a
    passenger with either count unknown falls in the null group.
    """
    p = _train(passengers(spark, folder, ["dataset", "sibsp", "parch", "survived"]))
    p = p.where(F.col("survived").isNotNull()).withColumn(
        "family_size", (F.col("sibsp") + F.col("parch") + 1).cast("int"))
    return profile.target_rate(p, ["family_size"], "survived")


SURVIVAL_RATE_BY_FAMILY_SIZE_SQL = """
SELECT CAST(sibsp + parch + 1 AS INTEGER) AS family_size, count(*) AS n, avg(survived::DOUBLE) AS rate,
       avg(survived::DOUBLE) - 1.96 * stddev_samp(survived::DOUBLE) / sqrt(count(*)) AS lower,
       avg(survived::DOUBLE) + 1.96 * stddev_samp(survived::DOUBLE) / sqrt(count(*)) AS upper
FROM passengers WHERE dataset = 'train' AND survived IS NOT NULL GROUP BY ALL
"""


def sex_rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of 'women survive, men do not' per class, plus all classes (pclass null)."""
    p = _train(passengers(spark, folder, ["dataset", "pclass", "sex", "survived"]))
    p = p.where(F.col("survived").isNotNull())
    pred = F.when(F.col("sex") == "female", 1).otherwise(0)
    return p.rollup("pclass").agg(F.count(F.lit(1)).alias("n"),
                                  F.avg((pred == F.col("survived")).cast("double")).alias("accuracy"))


SEX_RULE_ACCURACY_SQL = """
SELECT pclass, count(*) AS n,
       avg(CASE WHEN (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM passengers WHERE dataset = 'train' AND survived IS NOT NULL
GROUP BY ROLLUP (pclass)
"""


def highest_fare_passengers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` fares (ties by passenger id), ranked 1..k.

    A per-partition top-k followed by a merge of at most ``k`` rows per
    partition; the table is never sorted as a whole.
    """
    p = passengers(spark, folder, ["passenger_id", "name", "fare"]).where(F.col("fare").isNotNull())
    top = p.orderBy(F.col("fare").desc(), F.col("passenger_id").asc()).limit(k)
    # The window runs over the ``k`` kept rows only.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("fare").desc(), F.col("passenger_id"))))
    return ranked.select(F.col("rank").cast("int"), "passenger_id", "name", "fare")


HIGHEST_FARE_PASSENGERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fare DESC, passenger_id) AS INTEGER) AS rank, passenger_id, name, fare
  FROM passengers WHERE fare IS NOT NULL
) WHERE rank <= 10
"""


def approx_fare_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Fare deciles per class from a bounded-memory sketch (rank error within 1 %)."""
    p = passengers(spark, folder, ["pclass", "fare"])
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return profile.approx_quantiles(p, "fare", "pclass", probs, accuracy)


# --- splits ------------------------------------------------------------------

def holdout_split(spark: SparkSession, folder: str, test_size: float = 0.3, seed: int = 30) -> DataFrame:
    """Seeded 70/30 split of training passengers, independent of partitioning."""
    p = _train(passengers(spark, folder, ["passenger_id", "dataset"]))
    return seeded_holdout(p, "passenger_id", test_size, seed).select("passenger_id", "split")


HOLDOUT_SPLIT_SQL = """
WITH h AS (
  SELECT passenger_id, ('0x' || substr(md5('30:' || passenger_id::VARCHAR), 1, 15))::BIGINT AS hv
  FROM passengers WHERE dataset = 'train'
), r AS (
  SELECT passenger_id, row_number() OVER (ORDER BY hv, passenger_id) - 1 AS rk, count(*) OVER () AS n FROM h
)
SELECT passenger_id, CASE WHEN rk < (3 * n + 9) // 10 THEN 'holdout' ELSE 'fit' END AS split FROM r
"""


# --- CSV round trip ----------------------------------------------------------

def passenger_csv_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write passengers as a header CSV folder and read it back with the table's schema."""
    from tabforge.sources.csv import read_csv, write_csv
    from tabforge.workspace import fresh_path
    p = passengers(spark, folder)
    out = path or fresh_path(spark, "passengers_csv")
    write_csv(p, out)
    return read_csv(spark, out, schema=p.schema)


PASSENGER_CSV_ROUND_TRIP_SQL = "SELECT * FROM passengers"


# --- survival model ----------------------------------------------------------

MODEL_FEATURES = ["pclass", "sex_code", "age", "fare_log", "family_size", "title_code", "deck_code", "port_code",
                  "ticket_code"]
SPLIT_SEED = 30


def survival_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every passenger, with fills and codes learned on training rows,
    the 70/30 fit/holdout split of training rows, and the assembled vector."""
    from tabforge.operators.models import assemble_features
    p = passengers(spark, folder)
    train = _with_title(_train(p)).withColumns({
        "deck": first_letter(F.col("cabin"), DEFAULT_DECK),
        "port": F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)),
        "ticket_prefix": token_prefix(F.col("ticket"))})
    feats = feature_columns(p, fit_on=train, vocab_on=train)
    split = seeded_holdout(feats.where(F.col("dataset") == "train"), "passenger_id", 0.3, SPLIT_SEED)
    test = feats.where(F.col("dataset") != "train").withColumn("split", F.lit("test"))
    rows = split.unionByName(test)
    return assemble_features(rows, MODEL_FEATURES).withColumn("label", F.col("survived").cast("double"))


def survival_model(spark: SparkSession, folder: str, rows: DataFrame | None = None, max_iter: int = 100,
                   step: float = 0.1):
    """Boosted trees (100 rounds, rate 0.1) on the fit side; saved and reused."""
    from tabforge.operators.models import model_path
    from tabforge.operators.trees import TreeSettings, fit_trees, saved_trees
    path = model_path(spark, "survival", folder, max_iter, step, SPLIT_SEED)

    def fit():
        known = survival_rows(spark, folder) if rows is None else rows
        return fit_trees(known.where(F.col("split") == "fit"), TreeSettings(True, max_iter, step))

    return saved_trees(spark, path, fit)


def survival_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the survival model on its fit and holdout rows, beside the
    holdout majority-class share."""
    rows = survival_rows(spark, folder).persist()
    model = survival_model(spark, folder, rows)
    scored = model.transform(rows.where(F.col("split") != "test").where(F.col("survived").isNotNull()))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_share"))


def survival_prediction_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predicted survival (0/1) of every test passenger, written as a header CSV."""
    from tabforge.sources.csv import written_csv
    from tabforge.workspace import fresh_path
    rows = survival_rows(spark, folder)
    model = survival_model(spark, folder, rows)
    pred = model.transform(rows.where(F.col("split") == "test")).select(
        "passenger_id", F.col("prediction").cast("int").alias("survived"))
    return written_csv(pred, output or fresh_path(spark, "survival_submission"))
