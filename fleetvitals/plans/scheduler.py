"""Jobs for database scheduler monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators.scheduler import calendars, runs
from fleetvitals.plans import defaults
from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources import files
from fleetvitals.sources.delimited import write_delimited
from fleetvitals.sources.telemetry import read_table, read_tables


def scheduler_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active scheduler jobs with their last and next run."""
    return runs.scheduler_job_status(read_table(spark, data_dir, "database_polls"))


def failed_job_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    days: int = runs.FAILURE_LOOKBACK_DAYS,
) -> DataFrame:
    """Return recently failed scheduler runs with their error messages."""
    return runs.failed_job_runs(read_table(spark, data_dir, "job_runs"), as_of, days)


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's streaks of consecutive failures and when it recovered."""
    return runs.find_failure_streaks(read_table(spark, data_dir, "job_runs"))


def job_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs across the fleet by error code."""
    return runs.summarize_error_codes(read_table(spark, data_dir, "job_runs"))


def failed_job_snapshot_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed run to the snapshot that covers it and that snapshot's top statement."""
    tables = read_tables(
        spark, data_dir, "job_runs", "database_polls", "awr_snapshots", "awr_sqlstats"
    )
    return runs.match_failures_to_snapshots(*tables)


def scheduler_missed_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Find scheduled runs that never started. Unsupported calendars are written to the `Unchecked` folder."""
    polls, job_runs = read_tables(spark, data_dir, "database_polls", "job_runs")
    folder = output_dir or new_scratch_path(spark, "calendars")
    with files.published_folder(
        spark, f"{folder}/Unchecked", files.generate_run_name()
    ) as unchecked_dir:
        write_delimited(calendars.find_unsupported_calendars(polls), unchecked_dir)
    return calendars.find_missed_runs(polls, job_runs, as_of)
