"""Instances, containers and components as of each database's latest poll, and its state change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.times import parse_printed_time, seconds_between
from fleetvitals.operators.common.groups import explode_latest_entries, get_latest_polls
from fleetvitals.operators.common.series import (
    Fold,
    aggregate_earlier_rows,
    with_previous_row,
)
from fleetvitals.sources.schemas import CATALOG_POLL_KEY

STATE_COLUMNS = ("database_role", "open_mode", "log_mode", "flashback_on")


def database_overview(database_polls: DataFrame) -> DataFrame:
    """Return every running instance with its host, startup time and its database's mode and role."""
    poll_columns = [
        "polled_at",
        "open_mode",
        "log_mode",
        "database_role",
        "controlfile_type",
    ]
    return explode_latest_entries(database_polls, "instances", *poll_columns).select(
        *CATALOG_POLL_KEY,
        "inst_id",
        "instance_name",
        "host_name",
        "startup_time",
        "open_mode",
        "logins",
        "log_mode",
        "status",
        "database_role",
        "controlfile_type",
    )


def container_status(database_polls: DataFrame) -> DataFrame:
    """Return the open mode and uptime of every container on every instance."""
    return explode_latest_entries(database_polls, "containers", "polled_at").select(
        "db_id",
        "con_id",
        "inst_id",
        "dbid",
        F.col("name").alias("con_name"),
        "open_mode",
        "restricted",
        "open_time",
        seconds_between(F.col("open_time"), F.col("polled_at")).alias("uptime_s"),
    )


def container_list(database_polls: DataFrame) -> DataFrame:
    """List the available containers. A container whose open state differs across instances has one row per state."""
    return (
        container_status(database_polls)
        .select("db_id", "con_id", "con_name", "open_mode", "restricted")
        .distinct()
    )


def component_status(database_polls: DataFrame) -> DataFrame:
    """Return the version and status of each database's installed components."""
    components = explode_latest_entries(database_polls, "components")
    return components.withColumn(
        "modified_at", parse_printed_time(F.col("modified"))
    ).drop("modified")


def snapshot_settings(database_polls: DataFrame) -> DataFrame:
    """Return each container's snapshot interval and retention period."""
    controls = explode_latest_entries(database_polls, "snapshot_controls").filter(
        F.col("con_id").isNotNull()
    )
    return controls.groupBy("db_id", "con_id").agg(
        F.max("snap_interval_s").alias("snap_interval_s"),
        F.max("retention_s").alias("retention_s"),
    )


def get_reporting_containers(database_polls: DataFrame) -> DataFrame:
    """Return each container that has a name and a `dbid`, with its database's name and sorted `inst_ids`."""
    inst_ids = F.sort_array(F.array_distinct(F.array_compact("instances.inst_id")))
    return (
        get_latest_polls(database_polls)
        .withColumn("inst_ids", F.coalesce(inst_ids, F.array()))
        .select("db_id", "db_unique_name", "inst_ids", F.inline("containers"))
        .select(
            "db_id",
            "con_id",
            "dbid",
            F.col("name").alias("con_name"),
            "db_unique_name",
            "inst_ids",
        )
        .dropna(subset=["dbid", "con_name"])
        .distinct()
    )


def get_report_scope(database_polls: DataFrame) -> DataFrame:
    """Return the containers available for reporting, each with its dbid, instances and snapshot settings."""
    containers = get_reporting_containers(database_polls).filter(
        F.col("con_id").isNotNull()
    )
    with_instances = containers.withColumn(
        "instance_list", F.array_join(F.col("inst_ids").cast("array<string>"), ",")
    )
    return with_instances.drop("inst_ids").join(
        snapshot_settings(database_polls), ["db_id", "con_id"], "left"
    )


def build_state_periods(database_polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each database's role, open mode, log mode and flashback setting.

    Each period is valid until the next one begins; the current period has a null `valid_to`.
    """
    polls = with_previous_row(
        database_polls.select(*CATALOG_POLL_KEY, *STATE_COLUMNS).distinct(),
        ["db_id"],
        "polled_at",
        *STATE_COLUMNS,
    )
    is_unchanged = F.struct(*STATE_COLUMNS) == F.col("previous").dropFields("polled_at")
    flagged = polls.select(
        *CATALOG_POLL_KEY,
        *STATE_COLUMNS,
        F.when(is_unchanged, 0).otherwise(1).alias("changed"),
    )
    change_counts = aggregate_earlier_rows(
        flagged, ["db_id"], "polled_at", changes=Fold(F.sum, F.col("changed"))
    )
    version = (coalesce_zero("changes") + F.col("changed")).cast("int").alias("version")
    periods = change_counts.groupBy("db_id", version, *STATE_COLUMNS).agg(
        F.min("polled_at").alias("valid_from"), F.count("*").alias("polls")
    )
    period_ends = periods.select(
        "db_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    with_valid_to = periods.join(period_ends, ["db_id", "version"], "left")
    return with_valid_to.select(
        "db_id", "valid_from", "valid_to", "version", *STATE_COLUMNS, "polls"
    )
