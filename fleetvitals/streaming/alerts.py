"""Streaming jobs that emit each alert exactly once.

The state store holds only the last hour of alerts, which drops most duplicates cheaply. Duplicates
that arrive later are detected by checking the stored alerts for the same day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import lines
from fleetvitals.operators.common.groups import explode_latest_entries, get_latest_polls
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.hosts.mounts import (
    ALERT_PERCENT,
    LISTING_KEY,
    parse_mount_usage,
    is_watched,
    split_mount_line,
    get_mount_listings,
)
from fleetvitals.operators.scheduler.runs import has_failed
from fleetvitals.sources.schemas import JOB_RUN_KEY, SCHEDULER_JOB_KEY
from fleetvitals.streaming.runtime import (
    StreamJob,
    build_deduplicated_append_job,
    deduplicate_by_key,
    without_recent_repeats,
)


def _deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], time: str, late_limit: str | None
) -> DataFrame:
    return (
        deduplicate_by_key(rows, keys, time, late_limit)
        if late_limit
        else without_recent_repeats(rows, keys)
    )


def mount_alerts(
    host_outputs: DataFrame,
    folder: str,
    late_limit: str | None = None,
    threshold: int = ALERT_PERCENT,
) -> StreamJob:
    """Build a job that emits one alert per listing and mount point that is at least `threshold` percent full."""
    watched_lines = F.filter(lines(F.col("output_text")), is_watched)
    usages = F.transform(
        watched_lines, lambda line: F.struct(*parse_mount_usage(split_mount_line(line)))
    )
    high_usages = F.filter(usages, lambda usage: usage["use_pct"] >= threshold)
    # Deduplicate mount points within each listing, which requires no streaming state.
    matching_usages = F.filter(
        "full", lambda usage: usage["mounted_on"] == F.col("mounted_on")
    )
    alerts_df = (
        get_mount_listings(host_outputs)
        .withColumn("full", high_usages)
        .withColumn("mounted_on", F.explode(F.array_distinct("full.mounted_on")))
        .select(
            *LISTING_KEY,
            "mounted_on",
            F.array_max(matching_usages["use_pct"]).alias("use_pct")
        )
    )
    keys = [*LISTING_KEY, "mounted_on"]
    return build_deduplicated_append_job(
        _deduplicate_stream(alerts_df, keys, "captured_at", late_limit),
        keys,
        "captured_at",
        folder,
    )


def failed_job_alerts(
    job_runs: DataFrame,
    database_polls: DataFrame,
    folder: str,
    late_limit: str | None = None,
) -> StreamJob:
    """Build a job that emits one alert per failed run, with the database name and next run from static poll data."""
    first_error_line = F.regexp_extract("additional_info", r"^[^\r\n]*", 0).alias(
        "first_error_line"
    )
    detail_columns = ["owner", "job_name", "log_date", "error_no"]
    failed_runs_df = job_runs.filter(has_failed()).select(
        *JOB_RUN_KEY, *detail_columns, first_error_line
    )
    db_names_df = get_latest_polls(database_polls).select("db_id", "db_unique_name")
    grouped_jobs = explode_latest_entries(database_polls, "scheduler_jobs").groupBy(
        *SCHEDULER_JOB_KEY
    )
    next_runs_df = grouped_jobs.agg(F.max("next_run_date").alias("next_run_date"))
    enriched_df = lookup_join(
        _deduplicate_stream(failed_runs_df, JOB_RUN_KEY, "log_date", late_limit),
        db_names_df,
        ["db_id"],
        ["log_id"],
        "left",
    )
    alerts_df = lookup_join(
        enriched_df, next_runs_df, SCHEDULER_JOB_KEY, ["log_id"], "left"
    )
    output_df = alerts_df.select(
        *JOB_RUN_KEY,
        "db_unique_name",
        *detail_columns,
        "first_error_line",
        "next_run_date"
    )
    return build_deduplicated_append_job(output_df, JOB_RUN_KEY, "log_date", folder)
