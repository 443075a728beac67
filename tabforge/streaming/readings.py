"""Machine readings as a stream: a clean table with each reading once, alerts
for readings that signal a failure, and daily reading and failure counts per machine.

All jobs read Parquet files as they arrive in a folder, keep their progress
in a checkpoint on shared storage and can be stopped and restarted at any
point:

* The clean table drops repeated deliveries with streaming deduplication on
  ``udi`` (a copy may arrive any time later, so the set of seen ids is kept in
  the state store; ``rocksdb`` keeps it on disk rather than in executor
  memory) and appends to a Parquet table through the file sink, whose commit
  log makes every reading appear exactly once.
* Daily counts deduplicate within a 21-day event-time watermark, so readings
  delivered up to 20 days late still count while older state is dropped, and
  aggregate per machine and calendar day in update mode (that state holds
  one row per machine and day). Each micro-batch
  writes its updated groups to its own folder of an update log (rewritten
  whole if the batch is replayed), and the current counts are the latest
  update of every group.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Deliveries up to 20 days late must still count; state older than this goes.
LATE_DELIVERY = "21 days"


def reading_stream(spark: SparkSession, source_dir: str, schema: StructType, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` matching ``file_glob``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _use_state_store(spark: SparkSession, state_store: str | None) -> None:
    # The provider is recorded in the checkpoint, so a restarted query keeps
    # the one it started with.
    if state_store == "rocksdb":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start_dedup(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None, state_store: str | None = "rocksdb"):
    """Start the clean-table query: each ``udi`` appended once to ``output``."""
    _use_state_store(stream.sparkSession, state_store)
    writer = (stream.dropDuplicates(["udi"]).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_alerts(stream: DataFrame, score, threshold: float, output: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, state_store: str | None = "rocksdb"):
    """Start the alert query: each ``udi`` whose ``probability`` reaches ``threshold`` is appended once to ``output``.

    ``score`` adds the probability to raw readings. Readings below the threshold are
    dropped first, so the state holds the ids of alerts only.
    """
    _use_state_store(stream.sparkSession, state_store)
    alerts = score(stream).where(F.col("probability") >= threshold).select("udi", "product_id", "reading_ts", "probability")
    writer = (alerts.dropDuplicates(["udi"]).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    """The committed clean table (the sink's log hides partial writes)."""
    return spark.read.parquet(output)


def daily_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per machine and calendar day of ``reading_ts`` (as
    stored, no zone shift), the distinct readings, failures and mean finite
    torque.

    The watermark needs a zoned timestamp, so the stored wall-clock time is
    read as one only to measure lateness; the day comes from the stored value.
    """
    events = stream.withColumn("__event", F.col("reading_ts").cast("timestamp"))
    deduped = events.withWatermark("__event", LATE_DELIVERY).dropDuplicates(["udi", "__event"])
    torque = F.when(~F.isnan("torque_nm"), F.col("torque_nm"))
    return deduped.groupBy("product_id", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("target") == 1).alias("failures"),
        F.sum(torque).alias("torque_sum"), F.count(torque).alias("torque_n"))


def start_daily_counts(stream: DataFrame, updates: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None, state_store: str | None = "rocksdb"):
    """Start the daily-count query, logging every batch's updated groups under ``updates``."""
    _use_state_store(stream.sparkSession, state_store)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("product_id", "reading_date", "readings",
                           "failures", "torque_sum", "torque_n", F.lit(batch_id).cast("long").alias("batch_id"))
        out.write.mode("overwrite").parquet(posixpath.join(updates, f"batch_id={batch_id}"))

    writer = (daily_counts(stream).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_counts(spark: SparkSession, updates: str) -> DataFrame:
    """Current counts: the latest logged update of each (machine, day)."""
    log = spark.read.parquet(updates)
    latest = Window.partitionBy("product_id", "reading_date").orderBy(F.col("batch_id").desc())
    last = log.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1)
    return last.select("product_id", "reading_date", F.col("readings").cast("long"),
                       F.col("failures").cast("long"),
                       F.try_divide(F.col("torque_sum"), F.col("torque_n")).alias("mean_torque_nm"))
