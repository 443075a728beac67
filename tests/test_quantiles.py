"""Exact percentiles and modes against a brute-force NumPy computation, on
both the in-memory path and the distributed narrowing path."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tabforge.operators.quantiles import exact_percentiles, most_frequent

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = rng.choice(["a", "a", "a", "b", "c", None])
        v = rng.choice([rng.gauss(0, 10), float(rng.randint(0, 5)), rng.expovariate(0.01)])
        rows.append((g, v))
    # Odd rows: missing and NaN values, a one-value group, an all-missing
    # group, heavy ties and extreme magnitudes.
    rows += [("a", None), ("b", float("nan")), ("solo", 3.5), ("empty", None), ("empty", float("nan"))]
    rows += [("ties", 1.0)] * 50 + [("ties", 2.0)] * 3
    rows += [("wide", -1e300), ("wide", 1e300), ("wide", 0.0), ("wide", 5e-324)]
    return rows


def _brute(rows, probs):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None and not math.isnan(v):
            groups[g].append(v)
    out = {}
    for g, vals in groups.items():
        for p in probs:
            out[(g, p)] = (len(vals), float(np.quantile(np.array(vals), p)) if vals else None)
    return out


@pytest.fixture(scope="module")
def values(spark):
    rows = _rows()
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(5)


@pytest.mark.parametrize("mode", ["memory", "narrow", "narrow_tiny_buckets"])
def test_grouped_percentiles_match_brute_force(values, mode):
    rows, df = values
    kw = {"memory": {}, "narrow": {"in_memory_limit": 0, "finish_at": 20},
          "narrow_tiny_buckets": {"in_memory_limit": 0, "finish_at": 1, "buckets": 4}}[mode]
    got = {(r["g"], r["p"]): (r["n"], r["value"]) for r in exact_percentiles(df, "v", PROBS, ["g"], **kw).collect()}
    want = _brute(rows, PROBS)
    assert set(got) == set(want)
    for key, (n, v) in want.items():
        assert got[key][0] == n, key
        if v is None:
            assert got[key][1] is None, key
        else:
            assert math.isclose(got[key][1], v, rel_tol=1e-9, abs_tol=1e-300), (key, got[key], v)


@pytest.mark.parametrize("limit", [10**9, 0])
def test_global_percentiles_match_brute_force(values, limit):
    rows, df = values
    got = {r["p"]: r["value"] for r in exact_percentiles(df.where("g = 'a'"), "v", PROBS,
                                                           in_memory_limit=limit, finish_at=10).collect()}
    vals = np.array([v for g, v in rows if g == "a" and v is not None and not math.isnan(v)])
    for p in PROBS:
        assert math.isclose(got[p], float(np.quantile(vals, p)), rel_tol=1e-9)


def test_percentiles_of_empty_table(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert [(r["n"], r["value"]) for r in exact_percentiles(df, "v", [0.5]).collect()] == [(0, None)]
    assert exact_percentiles(df, "v", [0.5], ["g"]).count() == 0


def test_most_frequent_breaks_ties_to_smallest(spark):
    rows = [("x", 3), ("x", 1), ("x", 3), ("x", 1), ("x", 2), ("y", 9), ("y", None), (None, 4), ("z", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["mode"] for r in most_frequent(df, "v", ["g"]).collect()}
    assert got == {"x": 1, "y": 9, None: 4}
    assert most_frequent(df, "v").first()["mode"] == 1
