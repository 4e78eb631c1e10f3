"""Look up snapshots by time. A history is one container's snapshots; snapshot IDs are shared across its instances."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.times import (
    HOUR,
    decimal_seconds_between,
    format_time,
    timestamp_lit,
    seconds_between,
)
from fleetvitals.operators.common.series import with_previous_row
from fleetvitals.sources.schemas import HISTORY, ROOT_CON_ID, SNAPSHOT_KEY

# The instance whose timestamps are used in report labels, unless the report is cluster-wide.
LABEL_INSTANCE = 1


def get_snapshot_begin_times(snapshots: DataFrame) -> DataFrame:
    """Return the distinct snapshots of each instance with their `begin_interval_time`."""
    return snapshots.select(*SNAPSHOT_KEY, "begin_interval_time").distinct()


def activity_date() -> Column:
    """Return the date that activity is attributed to: the start date of its snapshot interval."""
    return F.col("begin_interval_time").cast("date").alias("activity_date")


def get_snapshot_spans(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with its earliest start (`began`) and latest end (`ended`) across instances."""
    return snapshots.groupBy(*HISTORY, "snap_id").agg(
        F.min("begin_interval_time").alias("began"),
        F.max("end_interval_time").alias("ended"),
    )


def get_root_histories(database_polls: DataFrame) -> DataFrame:
    """Return the history keys of root containers, which cover all containers' activity without double counting."""
    containers = database_polls.select("db_id", F.inline("containers"))
    return containers.filter(F.col("con_id") == ROOT_CON_ID).select(*HISTORY).distinct()


def format_range_label(
    begin_time: Column, end_time: Column, clock: str = "HHmm"
) -> Column:
    """Format a report's time range for use in a file name, e.g. 250310_0800_1600."""
    return F.concat(
        format_time(begin_time, f"yyMMdd_{clock}_"), format_time(end_time, clock)
    )


def _resolve_range_ends(
    begin_snaps: DataFrame, snapshots: DataFrame, interval: int, instance: int | None
) -> DataFrame:
    """Add `end_snap`, the timestamps of both snapshots, and the `outcome` to each `begin_snap` row."""
    if instance is not None:
        snapshots = snapshots.filter(F.col("instance_number") == instance)
    snapshot_times = snapshots.groupBy(*HISTORY, "snap_id").agg(
        F.min("end_interval_time").alias("time")
    )
    ranges = begin_snaps.withColumn("end_snap", F.col("begin_snap") + interval)
    for bound in ("begin", "end"):
        bound_times = snapshot_times.withColumnsRenamed(
            {"snap_id": f"{bound}_snap", "time": f"{bound}_time"}
        )
        ranges = ranges.join(bound_times, [*HISTORY, f"{bound}_snap"], "left")
    outcome = (
        F.when(F.col("begin_snap").isNull(), "no_snapshot")
        .when(F.col("begin_time").isNull(), "begin_missing")
        .when(F.col("end_time").isNull(), "end_missing")
        .otherwise("ok")
    )
    return ranges.select(
        *begin_snaps.columns,
        "end_snap",
        "begin_time",
        "end_time",
        outcome.alias("outcome"),
    )


def resolve_snapshot(snapshots: DataFrame, requested_at: datetime) -> DataFrame:
    """Return `begin_snap` per history: the lowest snapshot ID ending at or after `requested_at` on any instance, or null."""
    ends_at_or_after = F.col("end_interval_time") >= timestamp_lit(requested_at)
    return snapshots.groupBy(*HISTORY).agg(
        F.min(F.when(ends_at_or_after, F.col("snap_id"))).alias("begin_snap")
    )


def resolve_snapshot_ranges(
    snapshots: DataFrame,
    requested_at: datetime,
    interval: int = 1,
    instance: int | None = LABEL_INSTANCE,
) -> DataFrame:
    """Resolve the range of `interval` snapshots from `requested_at` per history, and whether it is valid for a report.

    Both boundary snapshots must exist on `instance`, which also supplies their timestamps. If `instance`
    is None, they may exist on any instance and the earliest timestamp is used.
    """
    return _resolve_range_ends(
        resolve_snapshot(snapshots, requested_at), snapshots, interval, instance
    )


def resolve_report_ranges(
    snapshots: DataFrame,
    schedule_start: datetime,
    schedule_end: datetime,
    every: timedelta = HOUR,
    interval: int = 1,
) -> DataFrame:
    """Resolve a snapshot range for every history and scheduled time from `schedule_start` to `schedule_end`.

    To avoid a range join, each snapshot is bucketed into the last slot at or before its end time, leaving at most
    one row per history and slot. A slot resolves to the minimum snapshot ID in that slot or any later one.
    """
    last_slot = (schedule_end - schedule_start) // every
    if last_slot < 0:
        raise ValueError("the schedule ends before it begins")
    step_seconds = F.lit(every).cast("decimal(18, 6)")
    unclamped_slot = F.floor(
        decimal_seconds_between(
            timestamp_lit(schedule_start), F.col("end_interval_time")
        )
        / step_seconds
    )
    slot = F.greatest(F.least(unclamped_slot, F.lit(last_slot)), F.lit(-1)).cast("int")
    bucketed = snapshots.groupBy(*HISTORY, slot.alias("slot")).agg(
        F.min("snap_id").alias("snap_id")
    )
    slot_maps = bucketed.groupBy(*HISTORY).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "snap_id"))).alias("ids")
    )
    schedule = slot_maps.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(last_slot)))
    )
    backfill_window = Window.partitionBy(*HISTORY).orderBy(F.desc("slot"))
    begin_snaps = schedule.select(
        *HISTORY,
        (timestamp_lit(schedule_start) + F.lit(every) * F.col("slot")).alias(
            "requested_at"
        ),
        F.min(F.col("ids")[F.col("slot")]).over(backfill_window).alias("begin_snap"),
    )
    return _resolve_range_ends(begin_snaps, snapshots, interval, LABEL_INSTANCE).select(
        *begin_snaps.columns,
        "end_snap",
        "outcome",
        format_range_label(F.col("begin_time"), F.col("end_time")).alias("label"),
    )


def find_instance_restarts(snapshots: DataFrame) -> DataFrame:
    """Find instance restarts. The time from the last prior snapshot to startup is an upper bound on downtime."""
    instance_key = ["db_id", "instance_number"]
    lifetimes = snapshots.groupBy(*instance_key, "startup_time").agg(
        F.max("end_interval_time").alias("last_seen")
    )
    restarts = with_previous_row(
        lifetimes, instance_key, "startup_time", "last_seen"
    ).filter(F.col("previous").isNotNull())
    return restarts.select(
        *instance_key,
        "startup_time",
        F.col("previous.startup_time").alias("previous_startup"),
        "previous.last_seen",
        seconds_between(F.col("previous.last_seen"), F.col("startup_time")).alias(
            "max_downtime_s"
        ),
    )
