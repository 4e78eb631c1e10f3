"""Reports and aggregates computed from session samples alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import rounded_minutes
from fleetvitals.functions.text import truncate_column
from fleetvitals.sources.schemas import POLL_KEY, SAMPLE_KEY


def is_not_idle() -> Column:
    return F.col("wait_class") != "Idle"


def is_active() -> Column:
    """Return whether the session is executing a call and is not in an idle wait."""
    return (F.col("status") == "ACTIVE") & is_not_idle()


def is_blocked() -> Column:
    return F.col("blocking_session").isNotNull()


def blocker_instance() -> Column:
    """Return the blocker's instance, defaulting to the waiting session's instance when null."""
    return F.coalesce("blocking_instance", "inst_id")


def sample_date() -> Column:
    return F.col("sample_ts").cast("date").alias("sample_date")


def build_wait_aggregates() -> list[Column]:
    return [
        F.sum("seconds_in_wait").alias("total_seconds_in_wait"),
        F.sum("wait_time").alias("total_wait_time"),
    ]


def deduplicate_samples(samples: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per sample, with the sample key and the given columns.

    Duplicates are identical in every column, so `distinct` on a projection is exact. It shuffles only
    the selected columns and deduplicates map-side before the shuffle.
    """
    return samples.select(*SAMPLE_KEY, *columns).distinct()


def active_sessions(samples: DataFrame) -> DataFrame:
    """Return the active user sessions in each poll, with names truncated for display."""
    has_client = F.coalesce("program", "module").isNotNull()
    return deduplicate_samples(
        samples.filter(is_active() & F.col("username").isNotNull()),
        "serial_no",
        "con_name",
        truncate_column("username", 15),
        "sql_id",
        "event",
        "logon_time",
        F.when(
            has_client, F.substring(F.concat_ws("", "program", "module"), 1, 35)
        ).alias("program"),
        truncate_column("machine", 25),
        truncate_column("osuser", 10),
        "blocking_instance",
        "blocking_session",
        rounded_minutes(F.col("last_call_et")).alias("last_call_min"),
    )


def blocking_sessions(samples: DataFrame) -> DataFrame:
    """Return the blocked sessions in each poll, even if their blocker is missing from the poll."""
    return deduplicate_samples(
        samples.filter(is_blocked()),
        "serial_no",
        "con_name",
        "username",
        "blocking_instance",
        "blocking_session",
        "seconds_in_wait",
        "status",
        "module",
        "logon_time",
    )


def wait_state(samples: DataFrame) -> DataFrame:
    """Aggregate the non-idle waits in each poll by container, instance and event."""
    waits = deduplicate_samples(
        samples.filter(is_not_idle()),
        "con_name",
        "event",
        "wait_class",
        "seconds_in_wait",
        "wait_time",
    )
    return waits.groupBy(*POLL_KEY, "con_name", "inst_id", "event", "wait_class").agg(
        F.count("*").alias("sessions"), *build_wait_aggregates()
    )


def roll_up_activity(samples: DataFrame) -> DataFrame:
    """Roll up active samples by day, database, container and wait class, from `depth` 0 (fleet total) to 4."""
    dimensions = ["sample_date", "db_id", "con_name", "wait_class"]
    active_samples = deduplicate_samples(
        samples.filter(is_active()),
        "con_name",
        "wait_class",
        "sql_id",
        is_blocked().alias("blocked"),
    )
    # Pre-aggregate because the rollup replicates its input once per grouping level.
    per_statement = active_samples.groupBy(
        sample_date(), *dimensions[1:], "sql_id"
    ).agg(F.count("*").alias("samples"), F.count_if("blocked").alias("blocked_samples"))
    totals = per_statement.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("samples").alias("samples"),
        F.sum("blocked_samples").alias("blocked_samples"),
        F.count_distinct("sql_id").alias("statements"),
    )
    return totals.select(
        "depth", *dimensions, "samples", "blocked_samples", "statements"
    )
