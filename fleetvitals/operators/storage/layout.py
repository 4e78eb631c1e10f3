"""Storage layout of each database: control files, redo logs and disk groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import bytes_to_mb, rounded_ratio
from fleetvitals.operators.common.groups import (
    explode_latest_entries,
    get_latest_polls,
    with_total_rows,
)


def control_file_list(database_polls: DataFrame) -> DataFrame:
    """Return the current control files of each database."""
    latest_polls = get_latest_polls(database_polls)
    return latest_polls.select(
        "db_id", "db_unique_name", F.explode("control_files").alias("file_name")
    )


def redo_log_layout(database_polls: DataFrame) -> DataFrame:
    """Return the current redo log groups of each database, one row per member file."""
    groups = explode_latest_entries(database_polls, "redo_logs")
    members = explode_latest_entries(database_polls, "redo_members")
    return groups.join(members, ["db_id", "group_no"]).select(
        "db_id",
        "thread_no",
        "group_no",
        "member",
        "archived",
        "status",
        bytes_to_mb(F.col("bytes")).alias("size_mb"),
    )


def disk_group_usage(database_polls: DataFrame) -> DataFrame:
    """Return disk group size and utilization, plus a total row per database. `pct_used` is null for dismounted groups."""
    used_mb = F.col("total_mb") - F.col("free_mb")
    groups = explode_latest_entries(database_polls, "disk_groups").select(
        "db_id",
        F.lit(False).alias("is_total"),
        F.col("name").alias("group_name"),
        "sector_size",
        "block_size",
        "allocation_unit_size",
        "state",
        F.col("type").alias("group_type"),
        "total_mb",
        used_mb.alias("used_mb"),
        "free_mb",
        rounded_ratio(100 * used_mb, F.col("total_mb"), 2).alias("pct_used"),
    )
    return with_total_rows(
        groups, ["db_id"], ["total_mb", "used_mb", "free_mb"], is_total=True
    )
