"""Streaming jobs over the data directory.

Each job processes the available files and returns its output table. If `every` is set to a trigger
interval such as "1 minute", the job keeps running and checks for new files at that interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources.telemetry import read_table, stream_table
from fleetvitals.streaming import alerts, final, redo, sessions


def stream_wait_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Maintain running totals of non-idle waits per five-minute window, instance and event."""
    samples = stream_table(spark, data_dir, "session_samples")
    folder = output_dir or new_scratch_path(spark, "wait-windows")
    return sessions.wait_windows(samples, folder, late_limit).run(every)


def stream_blocking_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Group the waits caused by each blocker into episodes."""
    samples = stream_table(spark, data_dir, "session_samples")
    folder = output_dir or new_scratch_path(spark, "blocking-episodes")
    return sessions.blocking_episodes(samples, folder, late_limit).run(every)


def stream_undo_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Join sessions to their open transactions, regardless of arrival order."""
    samples = stream_table(spark, data_dir, "session_samples")
    resources = stream_table(spark, data_dir, "session_resources")
    folder = output_dir or new_scratch_path(spark, "undo-sessions")
    return sessions.undo_matches(samples, resources, folder, late_limit).run(every)


def stream_session_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest known state of every session."""
    samples = stream_table(spark, data_dir, "session_samples")
    folder = output_dir or new_scratch_path(spark, "session-registry")
    return sessions.session_registry(samples, folder).run(every)


def stream_archive_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the running count and volume of redo logs per thread and hour."""
    logs = stream_table(spark, data_dir, "archived_logs")
    folder = output_dir or new_scratch_path(spark, "hourly-redo")
    return redo.hourly_redo(logs, folder).run(every)


def stream_standby_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the current standby lag of every redo thread."""
    logs = stream_table(spark, data_dir, "archived_logs")
    folder = output_dir or new_scratch_path(spark, "standby-gaps")
    return redo.standby_gaps(logs, folder).run(every)


def stream_mount_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Emit one alert each time a file system is reported as nearly full."""
    outputs = stream_table(spark, data_dir, "host_outputs")
    folder = output_dir or new_scratch_path(spark, "mount-alerts")
    return alerts.mount_alerts(outputs, folder, late_limit).run(every)


def stream_failed_job_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Emit one alert per failed scheduler run, enriched with the job's next run."""
    runs = stream_table(spark, data_dir, "job_runs")
    polls = read_table(spark, data_dir, "database_polls")
    folder = output_dir or new_scratch_path(spark, "job-alerts")
    return alerts.failed_job_alerts(runs, polls, folder, late_limit).run(every)


def _stream_backlog_in_one_batch(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Stream a table with no limit on files per micro-batch.

    Backlogged or copied files may be listed in any order. Reading them in one batch keeps that order
    from making older records appear late.
    """
    return stream_table(spark, data_dir, table_name, files_per_batch=None)


def stream_blocking_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    delay_s: float = final.SAMPLE_DELAY.total_seconds(),
) -> DataFrame:
    """Emit one notice when a session starts blocking others and one when it stops. Notices are never retracted."""
    samples = _stream_backlog_in_one_batch(spark, data_dir, "session_samples")
    folder = output_dir or new_scratch_path(spark, "blocking-notices")
    return final.blocking_notices(samples, folder, timedelta(seconds=delay_s)).run(
        every
    )


def stream_closed_wait_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    delay_s: float = final.SAMPLE_DELAY.total_seconds(),
) -> DataFrame:
    """Emit finalized five-minute totals of non-idle waits. Samples sent more than `delay_s` late become corrections."""
    samples = _stream_backlog_in_one_batch(spark, data_dir, "session_samples")
    folder = output_dir or new_scratch_path(spark, "closed-waits")
    return final.build_finalized_wait_windows(
        samples, folder, timedelta(seconds=delay_s)
    ).run(every)


def stream_closed_archive_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    delay_s: float = final.LOG_DELAY.total_seconds(),
) -> DataFrame:
    """Emit finalized hourly totals of redo logs. Records collected more than `delay_s` late become corrections."""
    logs = _stream_backlog_in_one_batch(spark, data_dir, "archived_logs")
    folder = output_dir or new_scratch_path(spark, "closed-redo")
    return final.build_finalized_redo_hours(
        logs, folder, timedelta(seconds=delay_s)
    ).run(every)
