"""Per-database health scorecard and telemetry freshness checks."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import HOUR, timestamp_lit, seconds_between
from fleetvitals.operators.catalog.objects import invalid_object_details
from fleetvitals.operators.common.groups import get_latest_polls
from fleetvitals.operators.protection.backups import current_jobs, started_recently
from fleetvitals.operators.protection.redo import thread_progress
from fleetvitals.operators.scheduler.runs import failed_recently, has_failed
from fleetvitals.operators.sessions.activity import deduplicate_samples, is_blocked
from fleetvitals.sources.schemas import JOB_RUN_KEY

# Maps each regularly polled table to its timestamp column and the maximum age before its data is stale.
FRESHNESS_RULES = {
    "session_samples": ("sample_ts", timedelta(hours=24)),
    "awr_snapshots": ("end_interval_time", timedelta(hours=6)),
    "tablespace_polls": ("polled_at", timedelta(days=2)),
    "database_polls": ("polled_at", timedelta(days=4)),
}


def build_health_scorecard(
    database_polls: DataFrame,
    objects: DataFrame,
    job_runs: DataFrame,
    backup_jobs: DataFrame,
    archived_logs: DataFrame,
    samples: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per polled database with each health check's result and the number of checks that warn."""
    findings = {
        "invalid_objects": invalid_object_details(objects),
        "failed_runs": job_runs.filter(failed_recently(as_of))
        .select(*JOB_RUN_KEY)
        .distinct(),
        "failed_backups": current_jobs(backup_jobs).filter(
            has_failed() & started_recently(as_of)
        ),
        "blocked_samples": deduplicate_samples(samples.filter(is_blocked())),
    }
    scorecard = get_latest_polls(database_polls).select("db_id", "db_unique_name")
    for name, df in findings.items():
        scorecard = scorecard.join(
            df.groupBy("db_id").agg(F.count("*").alias(name)), "db_id", "left"
        )
    log_gaps = (
        thread_progress(archived_logs)
        .groupBy("db_id")
        .agg(F.max("log_gap").alias("max_log_gap"))
    )
    warning_count = sum(
        F.when(F.col(name) > 0, 1).otherwise(0) for name in (*findings, "max_log_gap")
    )
    return (
        scorecard.fillna(0, list(findings))
        .join(log_gaps, "db_id", "left")
        .withColumn("warning_count", warning_count)
    )


def check_collection_freshness(
    tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Return the latest timestamp and status ('fresh', 'stale' or 'missing') per database and polled table.

    Reports show the latest poll regardless of its age, so without this check a stalled collector would
    look like a healthy database.
    """
    last_seen_dfs = [
        tables[feed]
        .groupBy("db_id")
        .agg(F.lit(feed).alias("feed"), F.max(time_col).alias("last_seen"))
        for feed, (time_col, _) in FRESHNESS_RULES.items()
    ]
    per_database = (
        reduce(DataFrame.unionByName, last_seen_dfs)
        .groupBy("db_id")
        .pivot("feed", list(FRESHNESS_RULES))
    )
    checks = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.col(feed).alias("last_seen"),
            (
                seconds_between(F.col(feed), timestamp_lit(as_of))
                / HOUR.total_seconds()
            ).alias("age_hours"),
            F.when(F.col(feed).isNull(), "missing")
            .when(F.col(feed) < timestamp_lit(as_of - max_age), "stale")
            .otherwise("fresh")
            .alias("finding"),
        )
        for feed, (_, max_age) in FRESHNESS_RULES.items()
    ]
    return per_database.agg(F.max("last_seen")).select(
        "db_id", F.inline(F.array(*checks))
    )
