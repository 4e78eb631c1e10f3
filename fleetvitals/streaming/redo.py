"""Streaming jobs over archived redo log records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import sum_or_zero
from fleetvitals.functions.times import time_bucket_start
from fleetvitals.operators.protection.redo import thread_progress
from fleetvitals.sources.schemas import REDO_LOG_KEY, REDO_THREAD_KEY
from fleetvitals.sources.tables import KeyedTable
from fleetvitals.streaming.runtime import (
    StreamJob,
    build_foreach_batch_job,
    store_and_read_matching_rows,
    build_upsert_job,
)

THREAD_HOUR_KEY = (*REDO_THREAD_KEY, "hour_start")


def _max_size_per_log(records: DataFrame) -> DataFrame:
    return records.groupBy(*REDO_LOG_KEY, "first_time", "hour_start").agg(
        F.max("log_bytes").alias("log_bytes")
    )


def _aggregate_by_hour(records: DataFrame) -> DataFrame:
    grouped = _max_size_per_log(records).groupBy(*THREAD_HOUR_KEY)
    return grouped.agg(
        F.count("*").alias("switches"), sum_or_zero("log_bytes").alias("redo_bytes")
    )


def hourly_redo(archived_logs: DataFrame, folder: str) -> StreamJob:
    """Maintain the redo log count and size per thread and hour.

    A later record can increase a log's size, and a running sum cannot retract the old value. Logs are therefore
    stored in a table partitioned by hour instead of in streaming state, and each batch recomputes the affected hours.
    """
    spark = archived_logs.sparkSession
    switch_time = F.col("first_time")
    records = archived_logs.filter(switch_time.isNotNull()).select(
        *REDO_LOG_KEY,
        switch_time,
        time_bucket_start(switch_time).alias("hour_start"),
        "log_bytes",
    )
    table = KeyedTable(
        spark, f"{folder}/table", _aggregate_by_hour(records).schema, THREAD_HOUR_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        logs = store_and_read_matching_rows(
            _max_size_per_log(batch_df), batch_id, f"{folder}/logs", "hour_start"
        )
        table.upsert(_aggregate_by_hour(logs), batch_id)

    return build_foreach_batch_job(records, table, folder, process_batch)


def standby_gaps(archived_logs: DataFrame, folder: str) -> StreamJob:
    """Maintain the current standby lag per thread. It is derived from maxima, so stale records cannot regress it."""
    threads = thread_progress(
        archived_logs, F.max("collected_at").alias("last_collected_at")
    )
    return build_upsert_job(threads, REDO_THREAD_KEY, folder)
