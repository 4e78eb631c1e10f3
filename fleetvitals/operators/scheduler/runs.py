"""Scheduler job status, failed runs, error codes and the database workload at the time of each failure."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import timestamp_lit
from fleetvitals.operators.common.groups import explode_latest_entries
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.common.series import Fold, aggregate_later_rows
from fleetvitals.operators.statements.history import get_top_statement_per_snapshot
from fleetvitals.operators.statements.snapshots import (
    get_root_histories,
    get_snapshot_spans,
)
from fleetvitals.sources.schemas import (
    CONTAINER_KEY,
    HISTORY,
    JOB_RUN_KEY,
    SCHEDULER_JOB_KEY,
)

FAILURE_LOOKBACK_DAYS = 3
FINISHED_STATES = ("DISABLED", "SUCCEEDED")
ERROR_CODE_PATTERN = r"ORA-[0-9]{5}(?![0-9])"


def has_failed() -> Column:
    return F.col("status") == "FAILED"


def failed_recently(as_of: datetime, days: int = FAILURE_LOOKBACK_DAYS) -> Column:
    return has_failed() & (
        F.col("log_date") > timestamp_lit(as_of - timedelta(days=days))
    )


def scheduler_job_status(database_polls: DataFrame) -> DataFrame:
    """Return jobs that have run before and are not disabled or finished, with their last and next run times."""
    jobs = explode_latest_entries(database_polls, "scheduler_jobs")
    return jobs.filter(
        F.col("last_start_date").isNotNull() & ~F.col("state").isin(*FINISHED_STATES)
    ).select(
        *CONTAINER_KEY,
        F.col("owner").alias("schema_name"),
        "job_name",
        "state",
        "last_start_date",
        "last_run_s",
        "next_run_date",
        F.coalesce("job_type", F.lit("PROGRAM")).alias("job_type"),
        F.coalesce("repeat_interval", "schedule_name").alias("schedule"),
    )


def failed_job_runs(
    job_runs: DataFrame, as_of: datetime, days: int = FAILURE_LOOKBACK_DAYS
) -> DataFrame:
    """Return runs that failed in the last `days` days, with their full error text."""
    failed_runs = job_runs.filter(failed_recently(as_of, days))
    return failed_runs.select(
        *JOB_RUN_KEY,
        "owner",
        "job_name",
        "log_date",
        "run_s",
        "error_no",
        "additional_info",
    ).distinct()


def find_failure_streaks(job_runs: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failures and the time of the next successful run."""
    runs = job_runs.select(
        *SCHEDULER_JOB_KEY, "log_id", "log_date", "status", "error_no"
    ).distinct()
    # Gaps and islands: failures in the same streak are followed by the same number of non-failed runs.
    with_streak_id = aggregate_later_rows(
        runs,
        SCHEDULER_JOB_KEY,
        "log_date",
        ties=[F.desc("log_id")],
        series=Fold(F.sum, F.when(has_failed(), None).otherwise(1)),
        recovered_at=Fold(
            F.min, F.when(F.col("status") == "SUCCEEDED", F.col("log_date"))
        ),
    )
    run_struct = F.struct("log_date", "log_id", "error_no")
    streaks = (
        with_streak_id.filter(has_failed())
        .groupBy(*SCHEDULER_JOB_KEY, "series", "recovered_at")
        .agg(
            F.min(run_struct).alias("first"),
            F.max(run_struct).alias("last"),
            F.count("*").alias("failures"),
        )
    )
    return streaks.select(
        *CONTAINER_KEY,
        F.col("first.log_id").alias("first_log_id"),
        "owner",
        "job_name",
        F.col("first.log_date").alias("first_failed_at"),
        F.col("last.log_date").alias("last_failed_at"),
        "failures",
        F.col("last.error_no").alias("last_error_no"),
        "recovered_at",
    )


def summarize_error_codes(job_runs: DataFrame) -> DataFrame:
    """Count the failed runs, jobs and databases per error code, and how often it is first in an error stack."""
    error_codes = F.regexp_extract_all("additional_info", F.lit(ERROR_CODE_PATTERN), 0)
    failed_runs = (
        job_runs.filter(has_failed())
        .select(*SCHEDULER_JOB_KEY, "log_id", "log_date", error_codes.alias("codes"))
        .distinct()
    )
    error_code = F.col("error_code")
    per_job = (
        failed_runs.withColumn("error_code", F.explode(F.array_distinct("codes")))
        .groupBy("error_code", *SCHEDULER_JOB_KEY)
        .agg(
            F.sum(F.size("codes") - F.size(F.array_remove("codes", error_code))).alias(
                "mentions"
            ),
            F.count("*").alias("runs"),
            F.count_if(F.get("codes", 0) == error_code).alias("leading_runs"),
            F.min("log_date").alias("first_seen"),
            F.max("log_date").alias("last_seen"),
        )
    )
    return per_job.groupBy("error_code").agg(
        *(F.sum(name).alias(name) for name in ("mentions", "runs", "leading_runs")),
        F.count("*").alias("job_count"),
        F.count_distinct("db_id").alias("database_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def match_failures_to_snapshots(
    job_runs: DataFrame,
    database_polls: DataFrame,
    snapshots: DataFrame,
    sqlstats: DataFrame,
) -> DataFrame:
    """Match each failed run to the root snapshot that covers it and that snapshot's top statement.

    Runs and snapshot end times are unioned into one timeline per database to avoid a range join.
    """
    roots = (
        get_root_histories(database_polls)
        .groupBy("db_id")
        .agg(F.min("dbid").alias("dbid"))
    )
    failures = (
        job_runs.filter(has_failed())
        .select(*JOB_RUN_KEY, "job_name", "log_date")
        .distinct()
    )
    spans = get_snapshot_spans(
        lookup_join(snapshots, roots, HISTORY, ["snap_id"], "left_semi")
    )
    snapshot_ends = spans.join(
        get_top_statement_per_snapshot(sqlstats), [*HISTORY, "snap_id"], "left"
    ).select(
        "db_id",
        F.col("ended").alias("log_date"),
        F.struct("snap_id", "began", "top_sql_id", "top_elapsed_us").alias("snapshot"),
    )
    timeline = failures.unionByName(snapshot_ends, allowMissingColumns=True)
    matched = aggregate_later_rows(
        timeline,
        ["db_id"],
        "log_date",
        ties=[F.asc_nulls_first("log_id")],
        snapshot=Fold(F.min, F.col("snapshot")),
    ).filter(F.col("log_id").isNotNull())
    covering_snapshot = F.when(
        F.col("snapshot.began") <= F.col("log_date"), F.col("snapshot")
    )
    return lookup_join(matched, roots, ["db_id"], ["log_id"], "left").select(
        *failures.columns,
        "dbid",
        *(
            covering_snapshot[name].alias(name)
            for name in ("snap_id", "top_sql_id", "top_elapsed_us")
        ),
    )
