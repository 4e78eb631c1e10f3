"""A daily summary of every statement, updated incrementally as workload history arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.loads.deliveries import DeliveryTracker
from fleetvitals.operators.statements.history import build_measure_aggregates
from fleetvitals.operators.statements.snapshots import (
    activity_date,
    get_snapshot_begin_times,
)
from fleetvitals.scratch import spill_with_metrics
from fleetvitals.sources.schemas import (
    HISTORY,
    SCHEMAS,
    SNAPSHOT_KEY,
    STATEMENT_INTERVAL_KEY,
)
from fleetvitals.sources.tables import AppendTable, DailyTable

STATEMENT_DAY_KEY = (*HISTORY, "activity_date", "sql_id")
_SUMMARY_SCHEMA = """db_id bigint, dbid bigint, activity_date date, sql_id string, source_rows bigint, executions bigint,
    rows_processed bigint, elapsed_us bigint, buffer_gets bigint, last_shipped_at timestamp_ntz"""


class StatementSummary:
    """Manages the `summary`, `intervals` and `quarantine` tables in one folder.

    Incrementing the summary in place would double-count replayed rows. Instead, rows are deduplicated
    into `intervals` and the affected days are re-aggregated from there. A delivery can therefore be
    split arbitrarily, arrive out of order and be replayed any number of times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def build_table_spec(partition_column: str) -> tuple[StructType, str]:
            return (
                StructType.fromDDL(
                    f"{SCHEMAS['awr_sqlstats']}, {partition_column} date"
                ),
                partition_column,
            )

        self.folder = folder
        self.summary = DailyTable(
            spark,
            f"{folder}/summary",
            StructType.fromDDL(_SUMMARY_SCHEMA),
            "activity_date",
        )
        self.intervals = AppendTable(
            spark, f"{folder}/intervals", *build_table_spec("activity_date")
        )
        self.quarantine = DailyTable(
            spark, f"{folder}/quarantine", *build_table_spec("delivery_date")
        )

    def catch_up(
        self, sqlstats: DataFrame, snapshots: DataFrame, deliveries_per_step: int = 3
    ) -> None:
        """Merge quarantined rows whose snapshots have since arrived, then new deliveries, oldest first."""
        resolved = self.quarantine.read().join(
            snapshots, list(SNAPSHOT_KEY), "left_semi"
        )
        if not resolved.isEmpty():
            self.merge(resolved.drop("delivery_date"), snapshots)
        tracker = DeliveryTracker(
            sqlstats, "shipped_at", STATEMENT_INTERVAL_KEY, self.folder
        )
        tracker.load(
            tracker.pending(),
            deliveries_per_step,
            lambda rows: self.merge(rows, snapshots),
        )

    def merge(self, sqlstats: DataFrame, snapshots: DataFrame) -> None:
        """Merge rows into the summary. The quarantine is updated last, so an interrupted run loses no rows."""
        with_begin_times = sqlstats.distinct().join(
            get_snapshot_begin_times(snapshots), list(SNAPSHOT_KEY), "left"
        )
        rows, dates = spill_with_metrics(
            with_begin_times.select(
                *sqlstats.columns,
                activity_date(),
                F.col("shipped_at").cast("date").alias("delivery_date"),
            ),
            activity=F.collect_set("activity_date"),
            delivery=F.collect_set("delivery_date"),
        )
        is_orphaned = F.col("activity_date").isNull()
        self.intervals.append_missing(
            rows.filter(~is_orphaned), STATEMENT_INTERVAL_KEY, dates["activity"]
        )
        grouped = (
            self.intervals.read()
            .filter(F.col("activity_date").isin(dates["activity"]))
            .groupBy(*STATEMENT_DAY_KEY)
        )
        last_shipped = F.max("shipped_at").alias("last_shipped_at")
        self.summary.replace_days(
            grouped.agg(
                F.count("*").alias("source_rows"),
                *build_measure_aggregates(),
                last_shipped,
            )
        )
        unresolved = self.quarantine.read_days(dates["delivery"]).join(
            rows, list(STATEMENT_INTERVAL_KEY), "left_anti"
        )
        self.quarantine.replace_days(
            rows.filter(is_orphaned).drop("activity_date").unionByName(unresolved),
            dates["delivery"],
        )
