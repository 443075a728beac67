"""Actual-against-predicted tables: shared axis limits and the held-out
sale price plot rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabforge.operators.profile import with_axis_limits
from tabforge.plans.houses import house_price_actual_vs_predicted, houses


def test_axis_limits_cover_both_columns_and_skip_nulls(spark):
    rows = [(1, 3.0, 5.0), (2, -2.0, 0.5), (3, None, 9.0), (4, 4.0, None), (5, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "id int, actual double, predicted double")
    got = with_axis_limits(df).orderBy("id").collect()
    assert len(got) == len(rows)
    assert {r["axis_min"] for r in got} == {-2.0}
    assert {r["axis_max"] for r in got} == {9.0}


def test_axis_limits_of_empty_frame_are_null(spark):
    df = spark.createDataFrame([], "actual double, predicted double")
    out = with_axis_limits(df)
    assert out.count() == 0
    assert {"axis_min", "axis_max"} <= set(out.columns)


def test_price_plot_rows_match_table_prices(spark, small_dir):
    got = house_price_actual_vs_predicted(spark, small_dir).toPandas()
    assert len(got) > 0
    assert got["house_id"].is_unique
    prices = houses(spark, small_dir, ["house_id", "dataset", "sale_price"]).where(F.col("dataset") == "train")
    truth = {r["house_id"]: float(r["sale_price"]) for r in prices.collect() if r["sale_price"] is not None}
    for r in got.itertuples():
        assert r.house_id in truth
        assert r.actual == truth[r.house_id]
        assert math.isclose(r.residual, r.actual - r.predicted, rel_tol=0, abs_tol=1e-9)
    lo = min(got["actual"].min(), got["predicted"].min())
    hi = max(got["actual"].max(), got["predicted"].max())
    assert set(got["axis_min"]) == {lo}
    assert set(got["axis_max"]) == {hi}
