"""Recovery area usage and flashback status, as of each database's latest poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import BYTES_PER_MB, rounded_ratio
from fleetvitals.operators.common.groups import explode_latest_entries, get_latest_polls


def recovery_area_usage(database_polls: DataFrame) -> DataFrame:
    """Return each recovery area's size and utilization, rounded to integers. An unused area reports 0 percent."""
    space_limit = F.col("recovery_dest.space_limit")
    space_used = F.col("recovery_dest.space_used")
    pct_used = rounded_ratio(100 * space_used.cast("decimal(19, 0)"), space_limit, 0)
    configured_dbs = get_latest_polls(database_polls).filter(
        F.col("recovery_dest").isNotNull()
    )
    return configured_dbs.select(
        "db_id",
        F.col("recovery_dest.name").alias("dest_name"),
        rounded_ratio(space_limit, F.lit(BYTES_PER_MB), 0)
        .cast("bigint")
        .alias("size_mb"),
        rounded_ratio(space_used, F.lit(BYTES_PER_MB), 0)
        .cast("bigint")
        .alias("used_mb"),
        F.when(space_used != 0, pct_used).otherwise(0).cast("bigint").alias("pct_used"),
    )


def recovery_area_by_type(database_polls: DataFrame) -> DataFrame:
    """Return the used and reclaimable space of each recovery area by file type."""
    return explode_latest_entries(database_polls, "recovery_usage")


def flashback_status(database_polls: DataFrame) -> DataFrame:
    """Return the flashback setting, flashback window and required space for each instance."""
    db_columns = ["db_unique_name", "flashback_on"]
    instances = explode_latest_entries(database_polls, "instances", *db_columns).select(
        "db_id", "inst_id", *db_columns
    )
    return instances.join(
        explode_latest_entries(database_polls, "flashback_logs"),
        ["db_id", "inst_id"],
        "left",
    )
