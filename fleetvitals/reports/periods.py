"""Select the containers for a report and filter their history to the reporting period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.catalog.databases import get_reporting_containers
from fleetvitals.operators.statements.history import MEASURES, deduplicate_intervals
from fleetvitals.operators.statements.snapshots import (
    LABEL_INSTANCE,
    resolve_snapshot_ranges,
)
from fleetvitals.reports.arguments import validate_interval
from fleetvitals.scratch import spill_with_metrics
from fleetvitals.sources.schemas import HISTORY
from fleetvitals.sources.telemetry import filter_by_scope

HISTORY_TABLES = ("database_polls", "awr_snapshots", "awr_sqlstats")
REPORT_KEY = (*HISTORY, "con_name")


def select_containers(database_polls: DataFrame, container: str | None) -> DataFrame:
    return (
        filter_by_scope(get_reporting_containers(database_polls), container=container)
        .drop("con_id")
        .distinct()
    )


def resolve_report_periods(
    database_polls: DataFrame,
    snapshots: DataFrame,
    begin: datetime,
    interval: int = 1,
    container: str | None = None,
    instance: int | None = LABEL_INSTANCE,
) -> DataFrame:
    """Return each selected container with its snapshot range from `begin` and the lookup `outcome`."""
    ranges = resolve_snapshot_ranges(
        snapshots, begin, validate_interval(interval), instance
    )
    periods = select_containers(database_polls, container).join(
        ranges, list(HISTORY), "left"
    )
    return periods.fillna({"outcome": "no_snapshot"}).drop("inst_ids")


def is_ready() -> Column:
    return F.col("outcome") == "ok"


def find_unreportable_containers(periods: DataFrame) -> DataFrame:
    """Return the containers with a missing snapshot, indicating which snapshot is missing."""
    return periods.filter(~is_ready()).drop("begin_time", "end_time")


def get_period_intervals(
    periods: DataFrame, sqlstats: DataFrame, *period_columns: str
) -> DataFrame:
    """Return the deduplicated history rows within each ready period, with that period's `period_columns`.

    A delta belongs to the snapshot that ends its interval, so the begin snapshot's rows are excluded.
    Most history rows fall outside the period and are filtered out before any shuffle: the overall
    snapshot range is pushed down to the scan, and the snapshot list is broadcast or used as a Bloom filter.
    """
    snap_id = F.explode(F.sequence(F.col("begin_snap") + 1, "end_snap")).alias(
        "snap_id"
    )
    exploded_periods = periods.filter(is_ready()).select(
        *HISTORY, snap_id, *period_columns
    )
    period_snapshots, snap_bounds = spill_with_metrics(
        exploded_periods, least=F.min("snap_id"), greatest=F.max("snap_id")
    )
    # Spark builds one runtime filter per join column. No single key column identifies a snapshot, so hash all three.
    join_keys = [*HISTORY, "snap_id"]
    stats, snapshots = (
        df.filter(
            F.col("snap_id").between(snap_bounds["least"], snap_bounds["greatest"])
        ).withColumn("snapshot", F.xxhash64(*join_keys))
        for df in (sqlstats, period_snapshots)
    )
    return deduplicate_intervals(
        stats.join(snapshots, ["snapshot", *join_keys]),
        *MEASURES.values(),
        *period_columns
    )
