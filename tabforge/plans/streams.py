"""Streaming jobs over the machine reading feed, run to completion over the
files present in the table folder.

Each job keeps its checkpoint and output below the shared checkpoint folder,
under a name derived from the source folder and its oldest file. Running it again
resumes from its checkpoint and takes in the files added since. A replaced table
has another oldest file and starts a new run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tabforge.plans.machines import failure_model, score_readings
from tabforge.sources.tables import is_folder, oldest_file, table_path
from tabforge.streaming import readings as R
from tabforge.workspace import work_path

READINGS_FILE = "machine_readings.parquet"


def _run_dir(spark: SparkSession, name: str, folder: str) -> str:
    source = repr((folder, oldest_file(spark, table_path(folder, "machine_readings"))))
    return work_path(spark, "streams", f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:16]}")


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    path = table_path(folder, "machine_readings")
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return R.reading_stream(spark, path, schema)
    return R.reading_stream(spark, folder, schema, file_glob=READINGS_FILE)


def machine_reading_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading once, every column as delivered, from the reading stream."""
    run = _run_dir(spark, "readings_clean", folder)
    query = R.start_dedup(_stream(spark, folder), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return R.read_clean(spark, f"{run}/table")


def failure_counts_stream_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reading and failure counts per machine, maintained from the stream."""
    run = _run_dir(spark, "daily_counts", folder)
    query = R.start_daily_counts(_stream(spark, folder), f"{run}/updates", f"{run}/checkpoint")
    query.awaitTermination()
    return R.read_daily_counts(spark, f"{run}/updates")


#: Failure probability from which a reading raises an alert.
ALERT_THRESHOLD = 0.5


def failure_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for each reading that the saved failure model finds likely to be a failure.

    The model is fitted and saved before the stream starts, unless it already is; the
    stream only loads it. A run belongs to its model: a new model starts a new alert table.
    """
    model = failure_model(spark, folder)
    run = _run_dir(spark, f"failure_alerts-{model.uid}", folder)
    query = R.start_alerts(_stream(spark, folder), lambda df: score_readings(df, model), ALERT_THRESHOLD,
                           f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/table")


ALERT_SCHEMA = "udi long, product_id string, reading_ts timestamp_ntz, probability double"

MACHINE_READING_STREAM_DEDUP_SQL = "SELECT DISTINCT ON (udi) * FROM machine_readings"

FAILURE_COUNTS_STREAM_BY_DAY_SQL = """
SELECT product_id, CAST(reading_ts AS DATE) AS reading_date, count(*) AS readings,
       count(*) FILTER (WHERE target = 1) AS failures,
       avg(CASE WHEN NOT isnan(torque_nm) THEN torque_nm END) AS mean_torque_nm
FROM (SELECT DISTINCT ON (udi) * FROM machine_readings)
GROUP BY product_id, CAST(reading_ts AS DATE)
"""
