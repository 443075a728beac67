"""Every job that has a SQL statement beside it must return what DuckDB
returns for that statement, on the small tables and on the odd-rows tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tabforge.plans
from tabforge.testing.compare import compare_frames, duckdb_frame


def _cases():
    out = []
    for info in pkgutil.iter_modules(tabforge.plans.__path__):
        module = importlib.import_module(f"tabforge.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, attr), id=f"{info.name}.{attr[:-4].lower()}"))
    return out


CASES = _cases()


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    got = job(spark, folder).toPandas()
    want = duckdb_frame(folder, sql)
    problem = compare_frames(got, want)
    assert problem is None, problem
