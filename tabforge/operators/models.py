"""Model fitting and scoring with MLlib.

Feature tables are assembled into one vector column. MLlib models reject
missing values, so :func:`assemble_features` fills them with a sentinel and
adds a 0/1 indicator per column that had gaps; tree models can then split on
"missing" just as a native missing-value branch would.
"""

from __future__ import annotations

import hashlib
import math
import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.columns import q
from tabforge.sources.tables import folder_state
from tabforge.workspace import work_path

# Value standing in for a missing feature (paired with an indicator column).
MISSING_VALUE = -1.0
# Rows of a fit that are worth a task of their own, and rows that one task holds at most.
FEWEST_ROWS = 10_000
MOST_ROWS = 1_000_000


def assemble_features(df: DataFrame, features: list[str], out: str = "features",
                      indicators: bool = True) -> DataFrame:
    """Vector of the features with nulls (and NaN) filled, plus missing indicators."""
    cols = {}
    names = []
    for c in features:
        x = q(c).cast("double")
        missing = x.isNull() | F.isnan(x)
        cols[f"__f_{c}"] = F.when(missing, F.lit(MISSING_VALUE)).otherwise(x)
        names.append(f"__f_{c}")
        if indicators:
            cols[f"__m_{c}"] = missing.cast("double")
            names.append(f"__m_{c}")
    staged = df.withColumns(cols)
    vec = VectorAssembler(inputCols=names, outputCol=out).transform(staged)
    return vec.drop(*names)


def linear_regressor(label: str = "label") -> LinearRegression:
    """Ordinary least squares with intercept."""
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=False, solver="normal")


def forest_regressor(num_trees: int = 100, seed: int = 42, max_depth: int = 12,
                     subset: str = "all", label: str = "label") -> RandomForestRegressor:
    """Random forest regression; every feature is a split candidate by default."""
    # Deep trees: each row keeps the id of its current node between levels
    # (checkpointed every few levels) instead of walking every tree again.
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=num_trees, seed=seed,
                                 maxDepth=max_depth, featureSubsetStrategy=subset, cacheNodeIds=True,
                                 checkpointInterval=4, maxMemoryInMB=1024)


def feature_importance(model, names: list[str], spark: SparkSession) -> DataFrame:
    """Normalised impurity importances by feature name."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], "feature string, importance double")


def model_path(spark: SparkSession, name: str, folder: str, *keys) -> str:
    """Location for a named model fitted on the tables in ``folder`` with given settings.

    It stays the same while the tables do, and is a new one once any of them changes.
    """
    digest = hashlib.sha1(repr((folder, folder_state(spark, folder), keys)).encode()).hexdigest()[:16]
    return work_path(spark, "models", f"{name}-{digest}")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_exists(spark: SparkSession, path: str, part: str = "metadata") -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(posixpath.join(path, part))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def fitting_tasks(rows: int, slots: int) -> int:
    """Into how many tasks to deal rows that are read hundreds of times."""
    return max(1, min(slots, math.ceil(rows / FEWEST_ROWS)), math.ceil(rows / MOST_ROWS))


def fit_pipeline(stages: list, train: DataFrame) -> PipelineModel:
    """Fit ``stages`` on the rows of ``train``, dealt anew to as many tasks as their number is worth.

    Trees take a pass over the rows for every level and round. In the many small
    parts that joins and splits leave behind, starting tasks would take most of the time.
    """
    held = train.is_cached
    train = train if held else train.persist()
    try:
        tasks = fitting_tasks(train.count(), train.sparkSession.sparkContext.defaultParallelism)
        return Pipeline(stages=stages).fit(train.repartition(tasks))
    finally:
        if not held:
            train.unpersist()
