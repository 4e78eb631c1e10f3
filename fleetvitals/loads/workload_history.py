"""Workload history storage and retention-based purging for each container."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.times import decimal_seconds_between, timestamp_lit
from fleetvitals.operators.common.groups import explode_latest_entries, get_latest_polls
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.statements.snapshots import get_snapshot_spans
from fleetvitals.scratch import spilled
from fleetvitals.sources.schemas import (
    CATALOG_POLL_KEY,
    HISTORY,
    SCHEMAS,
    SNAPSHOT_KEY,
    STATEMENT_INTERVAL_KEY,
)
from fleetvitals.sources.tables import AppendTable, DailyTable, collect_distinct_dates


def retentions(database_polls: DataFrame) -> DataFrame:
    """Return each history's `retention_s` from its database's latest poll, taking the maximum if there are several."""
    controls = explode_latest_entries(database_polls, "snapshot_controls", "containers")
    matching_containers = F.filter(
        "containers", lambda container: container["con_id"] == F.col("con_id")
    )
    settings = controls.select(
        "db_id", F.explode(matching_containers["dbid"]).alias("dbid"), "retention_s"
    ).dropna()
    return settings.groupBy(*HISTORY).agg(F.max("retention_s").alias("retention_s"))


def compute_purge_watermarks(
    snapshots: DataFrame, database_polls: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the highest expired snapshot ID as `purged_through` for each history that has one."""
    spans = lookup_join(
        get_snapshot_spans(snapshots), retentions(database_polls), HISTORY, ["snap_id"]
    )
    expired = spans.filter(
        decimal_seconds_between(F.col("ended"), timestamp_lit(as_of))
        > F.col("retention_s")
    )
    return expired.groupBy(*HISTORY).agg(F.max("snap_id").alias("purged_through"))


def _is_purged() -> Column:
    return (F.col("snap_id") <= F.col("purged_through")).eqNullSafe(True)


def _append_new_rows(table: AppendTable, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not already in the table, skipping the write if there are none."""
    new_rows = spilled(rows.join(table.read(), list(keys), "left_anti"))
    if not new_rows.isEmpty():
        table.append(new_rows)


class _HistoryTable(DailyTable):
    """A deduplicated telemetry table, partitioned by the date of its `time` column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: tuple[str, ...],
        time: str,
    ):
        super().__init__(
            spark,
            f"{folder}/{name}",
            StructType.fromDDL(f"{SCHEMAS[name]}, day date"),
            "day",
        )
        self.keys, self.time = list(keys), time

    def add(self, rows: DataFrame, watermarks: DataFrame) -> None:
        unexpired = lookup_join(rows, watermarks, HISTORY, self.keys, "left").filter(
            ~_is_purged()
        )
        with_day = unexpired.withColumn("day", F.col(self.time).cast("date")).select(
            *self.schema.names
        )
        days = collect_distinct_dates(
            with_day.join(self.read(), self.keys, "left_anti"), "day"
        )
        if days:
            self.replace_days(
                with_day.filter(F.col("day").isin(days))
                .unionByName(self.read_days(days))
                .distinct()
            )

    def purge(self, watermarks: DataFrame) -> None:
        joined = lookup_join(self.read(), watermarks, HISTORY, self.keys, "left")
        is_expired = _is_purged()
        days = collect_distinct_dates(joined.filter(is_expired), "day")
        if days:
            self.replace_days(
                joined.filter(F.col("day").isin(days) & ~is_expired), days
            )

    def tally(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Count, per history, the distinct keys in `rows` that were purged from or retained in this table."""
        stored_keys = self.read().select(*self.keys, F.lit(True).alias("kept"))
        grouped = (
            rows.select(*self.keys)
            .distinct()
            .join(stored_keys, self.keys, "left")
            .groupBy(*HISTORY)
        )
        purged_count = F.count_if(F.col("kept").isNull())
        return grouped.agg(
            purged_count.alias(f"{prefix}_purged"),
            F.count("kept").alias(f"{prefix}_kept"),
        )


class WorkloadHistory:
    """The `awr_snapshots` and `awr_sqlstats` tables in one folder. Writes replace only the affected day partitions.

    The folder also stores the retention settings and each history's purge watermark, so purging
    needs no other input and purged rows are not reinserted if they are redelivered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.snapshots = _HistoryTable(
            spark, folder, "awr_snapshots", SNAPSHOT_KEY, "end_interval_time"
        )
        self.sqlstats = _HistoryTable(
            spark, folder, "awr_sqlstats", STATEMENT_INTERVAL_KEY, "shipped_at"
        )
        poll_schema = StructType.fromDDL(SCHEMAS["database_polls"])
        settings_schema = StructType(
            [
                poll_schema[name]
                for name in (*CATALOG_POLL_KEY, "containers", "snapshot_controls")
            ]
        )
        self._settings = AppendTable(spark, f"{folder}/settings", settings_schema)
        purge_schema = StructType.fromDDL(
            "db_id bigint, dbid bigint, purged_through bigint"
        )
        self._purges = AppendTable(spark, f"{folder}/purges", purge_schema)

    def retentions(self) -> DataFrame:
        return retentions(self._settings.read())

    def limits(self) -> DataFrame:
        """Return the `purged_through` watermark of each history that has been purged."""
        return (
            self._purges.read()
            .groupBy(*HISTORY)
            .agg(F.max("purged_through").alias("purged_through"))
        )

    def add(
        self, database_polls: DataFrame, snapshots: DataFrame, sqlstats: DataFrame
    ) -> None:
        """Store the latest retention settings and any rows that are not already stored or purged."""
        settings = get_latest_polls(database_polls.select(*self._settings.schema.names))
        write_tasks = (
            partial(_append_new_rows, self._settings, settings, CATALOG_POLL_KEY),
            partial(self.snapshots.add, snapshots, self.limits()),
            partial(self.sqlstats.add, sqlstats, self.limits()),
        )
        run_concurrently(snapshots.sparkSession, write_tasks)

    def purge(self, as_of: datetime) -> DataFrame:
        """Delete each history's rows up to its highest expired snapshot ID and return the purge watermarks.

        The watermarks are persisted first, so an interrupted purge is completed by any later one.
        """
        new_watermarks = compute_purge_watermarks(
            self.snapshots.read(), self._settings.read(), as_of
        )
        _append_new_rows(self._purges, new_watermarks, new_watermarks.columns)
        watermarks = self.limits()
        run_concurrently(
            watermarks.sparkSession,
            (
                partial(table.purge, watermarks)
                for table in (self.sqlstats, self.snapshots)
            ),
        )
        return watermarks

    def account(
        self, snapshots: DataFrame, sqlstats: DataFrame, *settings: DataFrame
    ) -> DataFrame:
        """Return purged and retained row counts for each history in the input, joined with its `settings`."""
        table_counts = self.snapshots.tally(
            snapshots, "snapshots"
        ), self.sqlstats.tally(sqlstats, "sqlstats")
        counts = DataFrame.join(*table_counts, list(HISTORY), "full").fillna(0)
        return reduce(
            lambda rows, setting: setting.join(rows, list(HISTORY), "right"),
            reversed(settings),
            counts,
        )
