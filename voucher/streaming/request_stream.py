"""Hourly search-request counts from the request log as it streams in.

Log files arrive in ``received_at`` order.  A row is too late when its
``submitted_at`` is more than 48 hours before the largest ``submitted_at``
of all rows received strictly earlier; that bound is the stream's event-time
watermark, evaluated exactly: the largest time of earlier micro-batches is
kept as a one-row state table, and rows received earlier within the same
batch are covered by a running maximum over the batch.  Retried requests
(same request_id) count once: kept ids are appended to an accepted table,
against which every batch is deduplicated.  Counts per (hour, attribute
type) are read from that table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucher.session import tune
from voucher.sources import catalogue_store as store

LATENESS = "48 hours"
_LATENESS_MICROS = 48 * 3600 * 1_000_000


def _paths(root: str) -> dict[str, str]:
    return {
        "accepted": os.path.join(root, "accepted"),
        "watermark": os.path.join(root, "watermark"),
        "checkpoint": os.path.join(root, "checkpoint"),
    }


def process_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    paths = _paths(root)
    version, _ = store.committed_state(spark, paths["watermark"])
    state = store.read_version(spark, paths["watermark"], version)
    before = state.first().max_submitted_us if state is not None else None
    rows = batch.select(
        "request_id", "attribute_type", F.unix_micros("submitted_at").alias("sub_us"), F.unix_micros("received_at").alias("rec_us"),
        # the UTC hour, by instant arithmetic so the session time zone plays no part
        F.timestamp_micros(F.floor(F.unix_micros("submitted_at") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)).alias("window_start"),
    )
    # The latest time received before a row lies in an earlier hour of receipt or earlier in the row's own.
    rows = rows.withColumn("hour", F.floor(F.col("rec_us") / F.lit(3_600_000_000)))
    hours = rows.groupBy("hour").agg(F.max("sub_us").alias("latest"))  # a few rows, however many requests
    hours = hours.select("hour", F.max("latest").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("before_hour"))
    earlier = Window.partitionBy("hour").orderBy("rec_us").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("sub_us").over(earlier), F.col("before_hour"), F.lit(before).cast("bigint"))
    judged = rows.join(hours, "hour").select(*rows.columns, seen.alias("seen_us")).persist()
    on_time = judged.where(F.col("seen_us").isNull() | (F.col("sub_us") >= F.col("seen_us") - F.lit(_LATENESS_MICROS)))
    fresh = on_time.dropDuplicates(["request_id"]).select("request_id", "window_start", "attribute_type")
    try:
        kept = spark.read.parquet(paths["accepted"])
        if before is not None:  # a retry bears the same time, so older requests can't return
            oldest = F.timestamp_micros(F.lit(before - _LATENESS_MICROS - 3_600_000_000))
            kept = kept.where(F.col("window_start") >= oldest)
        fresh = fresh.join(kept.select("request_id"), "request_id", "left_anti")
    except AnalysisException as e:
        if not store.path_not_found(e):  # nothing was accepted before the first batch
            raise
    fresh.write.mode("append").parquet(paths["accepted"])
    batch_max = judged.agg(F.max("sub_us").alias("m")).first().m
    new_max = max(v for v in (before, batch_max) if v is not None) if (before is not None or batch_max is not None) else None
    state_df = spark.createDataFrame([(new_max,)], "max_submitted_us bigint")
    store.write_version(spark, paths["watermark"], version + 1, state_df, [str(batch_id)])
    judged.unpersist()


def run_request_stream(spark: SparkSession, log_dir: str, root: str, max_files_per_trigger: int = 6) -> None:
    """Drain every request-log file under ``log_dir`` into the tables under ``root``.

    Files must arrive in received_at order; a batch may hold several of them,
    since rows received earlier within a batch are covered by the running
    maximum.
    """
    tune(spark)
    schema = spark.read.parquet(log_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(log_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(spark, root, df, batch_id))
        .option("checkpointLocation", _paths(root)["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    accepted = spark.read.parquet(_paths(root)["accepted"])
    return accepted.groupBy("window_start", "attribute_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))


# The final counts stated in SQL over the whole request log, for tests.
HOURLY_REQUEST_COUNTS_SQL = """
WITH seen AS (
  SELECT request_id, attribute_type, submitted_at,
         max(submitted_at) OVER (ORDER BY received_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '1 microsecond' PRECEDING) AS latest_before
  FROM search_requests
),
kept AS (
  SELECT DISTINCT ON (request_id) request_id, attribute_type, submitted_at FROM seen
  WHERE latest_before IS NULL OR submitted_at >= latest_before - INTERVAL '48 hours'
  ORDER BY request_id
)
SELECT make_timestamp(CAST(floor(epoch_us(submitted_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       attribute_type, count(*) AS n_requests
FROM kept GROUP BY 1, 2
"""
