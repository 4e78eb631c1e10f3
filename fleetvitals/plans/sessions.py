"""Jobs for session monitoring: activity, resources, blocking and fleet-wide estimates.

The screens include all polls by default, or only those from `since` to `until`. With `latest`, they
include only each database's most recent poll, which represents its current state.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.operators.sessions import activity, blocking, resources, sketches
from fleetvitals.operators.sessions.polls import PollChoice
from fleetvitals.scratch import new_scratch_path, spill_with_metrics
from fleetvitals.sources.tables import DailyTable
from fleetvitals.sources.telemetry import read_table, read_tables

TimeBound = datetime | None


def _read_selected_polls(
    spark: SparkSession, data_dir: str, choice: PollChoice, *others: str
) -> list[DataFrame]:
    return choice.rows(*read_tables(spark, data_dir, "session_samples", *others))


def active_sessions(
    spark: SparkSession,
    data_dir: str,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return the active user sessions in the selected polls."""
    return activity.active_sessions(
        *_read_selected_polls(spark, data_dir, PollChoice(since, until, latest))
    )


def blocking_sessions(
    spark: SparkSession,
    data_dir: str,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return the sessions in the selected polls that are blocked by another session."""
    return activity.blocking_sessions(
        *_read_selected_polls(spark, data_dir, PollChoice(since, until, latest))
    )


def wait_state(
    spark: SparkSession,
    data_dir: str,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Aggregate the non-idle waits in the selected polls by container, instance and event."""
    return activity.wait_state(
        *_read_selected_polls(spark, data_dir, PollChoice(since, until, latest))
    )


def top_cpu_sessions(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return the top sessions by CPU time per poll, container and instance."""
    samples, usage = _read_selected_polls(
        spark, data_dir, PollChoice(since, until, latest), "session_resources"
    )
    return resources.top_cpu_sessions(
        samples, usage, read_table(spark, data_dir, "database_polls"), limit
    )


def temp_sessions(
    spark: SparkSession,
    data_dir: str,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return active sessions that use temporary space."""
    samples, usage = _read_selected_polls(
        spark, data_dir, PollChoice(since, until, latest), "session_resources"
    )
    return resources.temp_sessions(
        samples, usage, read_table(spark, data_dir, "database_polls")
    )


def undo_sessions(
    spark: SparkSession,
    data_dir: str,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return sessions with an open transaction and their undo usage."""
    samples, usage = _read_selected_polls(
        spark, data_dir, PollChoice(since, until, latest), "session_resources"
    )
    return resources.undo_sessions(samples, usage)


def parallel_sessions(
    spark: SparkSession,
    data_dir: str,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return the coordinator and worker sessions of parallel queries."""
    samples, usage = _read_selected_polls(
        spark, data_dir, PollChoice(since, until, latest), "session_resources"
    )
    return resources.parallel_sessions(samples, usage)


def high_elapsed_sql(
    spark: SparkSession,
    data_dir: str,
    limit: int = 20,
    per_instance: bool = False,
    since: TimeBound = None,
    until: TimeBound = None,
    latest: bool = False,
) -> DataFrame:
    """Return the top sessions in each poll by their statement's elapsed time per execution."""
    samples, usage = _read_selected_polls(
        spark, data_dir, PollChoice(since, until, latest), "session_resources"
    )
    return resources.high_elapsed_sql(
        samples, read_table(spark, data_dir, "sql_cursors"), usage, limit, per_instance
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by day, database, container and wait class, including a fleet-wide total."""
    return activity.roll_up_activity(read_table(spark, data_dir, "session_samples"))


def session_cpu_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's CPU usage between polls."""
    tables = read_tables(
        spark, data_dir, "session_samples", "session_resources", "database_polls"
    )
    return resources.session_cpu_rates(*tables)


def blocker_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of each blocker on the sessions it blocks."""
    tables = read_tables(spark, data_dir, "session_samples", "session_resources")
    return blocking.compute_blocker_impact(*tables)


def blocking_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocker of each blocked session's wait chain."""
    return blocking.find_root_blockers(read_table(spark, data_dir, "session_samples"))


def deadlock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deadlocks: cycles of sessions that block each other."""
    return blocking.find_deadlock_cycles(read_table(spark, data_dir, "session_samples"))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles per day and event."""
    return sketches.estimate_wait_percentiles(
        read_table(spark, data_dir, "session_samples")
    )


def approx_heavy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: statements that account for a large share of all session activity."""
    return sketches.find_heavy_hitter_statements(
        read_table(spark, data_dir, "session_samples")
    )


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sessions, statements and machines per day and overall from stored daily sketches.

    Sketches are retained after the samples expire. Each run merges its samples into the stored days.
    """
    new_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "session_samples")
    )
    daily, metrics = spill_with_metrics(new_sketches, days=F.collect_set("sample_date"))
    table = DailyTable(
        spark,
        output_dir or new_scratch_path(spark, "activity-sketches"),
        daily.schema,
        "sample_date",
    )
    table.replace_days(
        sketches.merge_sketches(daily.unionByName(table.read_days(metrics["days"])))
    )
    return sketches.estimate_distinct_counts(table.read())
