"""Daily resource usage per container, for cost allocation."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import (
    list_sum,
    bytes_to_mb,
    coalesce_zero,
    percent,
    sum_or_zero,
)
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.sessions.activity import is_active
from fleetvitals.sources.schemas import (
    HISTORY,
    JOB_RUN_KEY,
    ROOT_CON_ID,
    SAMPLE_KEY,
    SNAPSHOT_KEY,
    STATEMENT_INTERVAL_KEY,
    TABLESPACE_POLL_KEY,
)

# Maps each `UsageFacts` field to its source telemetry table.
SOURCE_TABLES = {
    "containers": "database_polls",
    "snapshots": "awr_snapshots",
    "statements": "awr_sqlstats",
    "active_samples": "session_samples",
    "runs": "job_runs",
    "tablespaces": "tablespace_polls",
}
DATABASE_DAY_KEY = ("db_id", "usage_date")
_SUMMED = ("elapsed_us", "buffer_gets", "active_samples", "job_run_s")


class UsageFacts(NamedTuple):
    """Fact tables holding the telemetry keys and measures needed to compute usage."""

    containers: DataFrame
    snapshots: DataFrame
    statements: DataFrame
    active_samples: DataFrame
    runs: DataFrame
    tablespaces: DataFrame


def _to_usage_date(time_col: str) -> Column:
    return F.col(time_col).cast("date").alias("usage_date")


def extract_facts(table_name: str, df: DataFrame) -> DataFrame:
    """Extract usage facts from rows of one of the `SOURCE_TABLES`, without deduplicating them."""
    match table_name:
        case "database_polls":
            return df.select("db_id", F.inline("containers")).select(
                *HISTORY, "con_id", "name"
            )
        case "awr_snapshots":
            return df.select(*SNAPSHOT_KEY, _to_usage_date("begin_interval_time"))
        case "awr_sqlstats":
            shipped_date = F.col("shipped_at").cast("date").alias("shipped_date")
            return df.select(
                *STATEMENT_INTERVAL_KEY,
                "elapsed_time_delta",
                "buffer_gets_delta",
                shipped_date,
            )
        case "session_samples":
            return df.filter(is_active()).select(
                *SAMPLE_KEY, "con_name", _to_usage_date("sample_ts")
            )
        case "job_runs":
            return df.select(
                *JOB_RUN_KEY,
                F.col("run_s").alias("job_run_s"),
                _to_usage_date("log_date"),
            )
        case "tablespace_polls":
            size = coalesce_zero(list_sum(F.col("data_files.bytes"))) + coalesce_zero(
                list_sum(F.col("temp_files.bytes"))
            )
            return df.select(
                *TABLESPACE_POLL_KEY, size.alias("bytes"), _to_usage_date("polled_at")
            )
    raise ValueError(f"usage is not made of {table_name}")


def _aggregate_statement_usage(facts: UsageFacts) -> DataFrame:
    """Sum daily statement usage per container from root AWR histories, which cover each container exactly once."""
    roots = facts.containers.filter(F.col("con_id") == ROOT_CON_ID).select(*HISTORY)
    daily_totals = (
        facts.statements.join(
            lookup_join(facts.snapshots, roots, HISTORY, ["snap_id"], "left_semi"),
            list(SNAPSHOT_KEY),
        )
        .groupBy(*DATABASE_DAY_KEY, "con_dbid")
        .agg(
            F.sum("elapsed_time_delta").alias("elapsed_us"),
            F.sum("buffer_gets_delta").alias("buffer_gets"),
        )
    )
    con_names = facts.containers.groupBy("db_id", F.col("dbid").alias("con_dbid")).agg(
        F.min("name").alias("con_name")
    )
    return daily_totals.join(con_names, ["db_id", "con_dbid"], "left").drop("con_dbid")


def _aggregate_storage_usage(tablespaces: DataFrame) -> DataFrame:
    """Return each container's total file size as of its database's last poll of the day."""
    poll_totals = tablespaces.groupBy(*DATABASE_DAY_KEY, "polled_at", "con_name").agg(
        F.sum("bytes").alias("bytes")
    )
    recency_rank = F.rank().over(
        Window.partitionBy(*DATABASE_DAY_KEY).orderBy(F.desc("polled_at"))
    )
    return (
        poll_totals.withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age", "polled_at")
    )


def compute_container_daily_usage(facts: UsageFacts) -> DataFrame:
    """Aggregate SQL time, buffer gets, active samples, job run time and storage by database, day and container.

    `facts` must already be deduplicated.
    """
    samples = facts.active_samples.withColumn("active_samples", F.lit(1))
    sources = (
        _aggregate_statement_usage(facts),
        samples,
        facts.runs,
        _aggregate_storage_usage(facts.tablespaces),
    )
    usage = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy(*DATABASE_DAY_KEY, "con_name")
        .agg(
            *(sum_or_zero(name).alias(name) for name in _SUMMED),
            bytes_to_mb(F.sum("bytes")).alias("allocated_mb"),
        )
    )
    daily_elapsed_us = F.sum("elapsed_us").over(Window.partitionBy(*DATABASE_DAY_KEY))
    return usage.withColumn(
        "elapsed_pct", percent(F.col("elapsed_us"), daily_elapsed_us)
    )
