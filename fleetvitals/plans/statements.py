"""Jobs for SQL statement analysis: cached plans, workload history and AWR snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators.statements import cache, findings, history, snapshots
from fleetvitals.plans import defaults
from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources.tables import AppendTable
from fleetvitals.sources.telemetry import read_table, read_tables


def plan_lookup(
    spark: SparkSession, data_dir: str, sql_id: str | None = None
) -> DataFrame:
    """Return the plan lines of one or all statements from the cursor cache, falling back to history."""
    return cache.plan_lookup(read_table(spark, data_dir, "sql_cursors"), sql_id)


def literal_sql_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cached statements that differ only in their literals."""
    return cache.literal_sql_families(read_table(spark, data_dir, "sql_cursors"))


def stale_statistics_in_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with stale or missing statistics that cached plans depend on."""
    tables = read_tables(spark, data_dir, "schema_objects", "sql_cursors")
    return cache.stale_statistics_in_plans(*tables)


def sql_exec_history(
    spark: SparkSession, data_dir: str, sql_id: str | None = None
) -> DataFrame:
    """Return the execution history of one or all statements, per snapshot and instance."""
    tables = read_tables(spark, data_dir, "awr_sqlstats", "awr_snapshots")
    return history.sql_exec_history(*tables, sql_id)


def plan_regressions(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find statements whose current plan is much slower than another plan they have used."""
    return history.find_plan_regressions(
        read_table(spark, data_dir, "awr_sqlstats"), factor
    )


def sql_latency_anomalies(
    spark: SparkSession, data_dir: str, min_score: float = 6.0
) -> DataFrame:
    """Detect snapshots in which a statement's latency was far above its baseline."""
    return history.detect_latency_anomalies(
        read_table(spark, data_dir, "awr_sqlstats"), min_score
    )


def fleet_top_sql(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return each day's top statements by total time across the fleet."""
    tables = read_tables(
        spark,
        data_dir,
        "awr_sqlstats",
        "awr_snapshots",
        "database_polls",
        "sql_cursors",
    )
    return history.rank_fleet_statements(*tables, limit)


def instance_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly statement time is distributed across a cluster's instances."""
    tables = read_tables(spark, data_dir, "awr_snapshots", "awr_sqlstats")
    return history.compute_instance_load_balance(*tables)


def instance_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instance restarts, with an upper bound on the downtime of each."""
    return snapshots.find_instance_restarts(
        read_table(spark, data_dir, "awr_snapshots")
    )


def snapshot_ranges(
    spark: SparkSession,
    data_dir: str,
    at: datetime = defaults.YESTERDAY,
    interval: int = 1,
) -> DataFrame:
    """Resolve the begin and end snapshots of a report starting at `at`, per workload history."""
    return snapshots.resolve_snapshot_ranges(
        read_table(spark, data_dir, "awr_snapshots"), at, interval
    )


def report_ranges(
    spark: SparkSession,
    data_dir: str,
    first: datetime = defaults.SCHEDULE_START,
    last: datetime = defaults.AS_OF,
) -> DataFrame:
    """Resolve the snapshot range and file label for every hour of a report schedule."""
    return snapshots.resolve_report_ranges(
        read_table(spark, data_dir, "awr_snapshots"), first, last
    )


def advisor_recurring_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize recurring advisor findings from a table of mentions that is retained after the reports expire."""
    mentions = findings.mentions(read_table(spark, data_dir, "awr_snapshots"))
    table = AppendTable(
        spark,
        output_dir or new_scratch_path(spark, "advisor-mentions"),
        mentions.schema,
    )
    table.append_missing(mentions, findings.MENTION_KEY)
    return findings.summarize_recurring_findings(table.read())
