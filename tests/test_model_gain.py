"""Resampled intervals against theory, and the gain report against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from tabforge.operators.models import fit_pipeline, fitting_tasks


def test_fits_read_few_parts_and_leave_the_callers_rows_cached(spark):
    rows = spark.range(400).select(F.array((F.col("id") % 7).cast("double")).alias("x"), (F.col("id") % 7 > 3).cast("double").alias("label"))
    train = rows.repartition(40).select(array_to_vector("x").alias("features"), "label").persist()
    seen = []

    class Reader(RandomForestRegressor):
        def _fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    fitted = fit_pipeline([Reader(numTrees=1, seed=1)], train)
    assert seen == [1] and train.is_cached and fitted.transform(train).where("abs(label - prediction) > 0.2").isEmpty()
    assert [fitting_tasks(n, 8) for n in (0, 10_000, 10_001, 5_000_000, 50_000_000)] == [1, 1, 2, 8, 50]
    train.unpersist()
