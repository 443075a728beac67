"""Streams and saved models notice files that are added or replaced."""

from __future__ import annotations

import pytest

from tabforge.operators.models import model_path
from tabforge.plans.photos import IMAGES_AT_ONCE, _tensor_batches
from tabforge.plans.streams import machine_reading_stream_dedup
from tabforge.sources.tables import read_table


@pytest.fixture
def readings(spark, small_dir):
    return read_table(spark, small_dir, "machine_readings")


def test_stream_reads_part_files_and_those_added_later(spark, readings, tmp_path):
    folder, path = str(tmp_path), str(tmp_path / "machine_readings.parquet")
    first, second = readings.filter("udi % 2 = 0"), readings.filter("udi % 2 = 1")
    first.repartition(3).write.parquet(path)
    assert machine_reading_stream_dedup(spark, folder).count() == first.select("udi").distinct().count()
    second.repartition(2).write.mode("append").parquet(path)
    assert machine_reading_stream_dedup(spark, folder).count() == readings.select("udi").distinct().count()
    second.write.mode("overwrite").parquet(path)
    assert machine_reading_stream_dedup(spark, folder).count() == second.select("udi").distinct().count()


def test_models_belong_to_the_tables_they_were_fitted_on(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t.parquet"))
    before = model_path(spark, "m", str(tmp_path), 1)
    assert before == model_path(spark, "m", str(tmp_path), 1)
    spark.range(6).write.mode("overwrite").parquet(str(tmp_path / "t.parquet"))
    assert before != model_path(spark, "m", str(tmp_path), 1)


def test_tensors_leave_in_small_batches():
    import pyarrow as pa

    n = 3000
    batch = pa.record_batch({"path": [str(i) for i in range(n)], "data": [bytes([9] * 12)] * n, "height": [2] * n,
                             "width": [2] * n, "n_channels": [3] * n})
    sizes = [b.num_rows for b in _tensor_batches(8)([batch])]
    assert sum(sizes) == n and max(sizes) <= IMAGES_AT_ONCE
