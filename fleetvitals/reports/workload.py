"""Workload reports: execution statistics per SQL statement between two snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import MICROS_PER_SECOND
from fleetvitals.operators.common.joins import with_percent_of_total
from fleetvitals.operators.statements.history import MEASURES, build_measure_aggregates
from fleetvitals.operators.statements.snapshots import format_range_label
from fleetvitals.reports.arguments import parse_time
from fleetvitals.reports.periods import (
    HISTORY_TABLES,
    REPORT_KEY,
    get_period_intervals,
    resolve_report_periods,
    find_unreportable_containers,
)
from fleetvitals.reports.publishing import Published, ReportKind, publish
from fleetvitals.reports.rendering import get_style
from fleetvitals.scratch import checkpoint_dataframe, spilled
from fleetvitals.sources.schemas import HISTORY
from fleetvitals.sources.telemetry import read_tables

INSTANCE_REPORT = ReportKind("AWR", "Workload report", named_by_database=True)
CLUSTER_REPORT = ReportKind(
    "AWR_GLOBAL", "Cluster workload report", named_by_database=True
)
STATEMENT_REPORT = ReportKind("SQLRPT", "Statement report")

# Period columns carried onto every row in that period.
_LABEL_COLUMNS = (
    "con_name",
    "db_unique_name",
    "begin_snap",
    "end_snap",
    "begin_time",
    "end_time",
)


def _file_name_column(prefix: str, parts: list[str], extension: str) -> Column:
    label = format_range_label(F.col("begin_time"), F.col("end_time"))
    return F.concat(
        F.concat_ws("_", F.lit(prefix), *parts, label), F.lit(extension)
    ).alias("file_name")


def _aggregate_by_plan(periods: DataFrame, sqlstats: DataFrame) -> DataFrame:
    plan_key = [
        *HISTORY,
        *_LABEL_COLUMNS,
        "instance_number",
        "sql_id",
        "plan_hash_value",
    ]
    totals_df = (
        get_period_intervals(periods, sqlstats, *_LABEL_COLUMNS)
        .groupBy(*plan_key)
        .agg(*build_measure_aggregates())
    )
    return totals_df.withColumns(
        {
            "elapsed_s_per_exec": F.try_divide(
                F.col("elapsed_us") / MICROS_PER_SECOND, "executions"
            ),
            "gets_per_exec": F.try_divide("buffer_gets", "executions"),
        }
    )


def instance_workload(
    periods: DataFrame, sqlstats: DataFrame, extension: str = ".html"
) -> DataFrame:
    """Aggregate by container, instance, statement and plan, and add each instance's report file name."""
    return _aggregate_by_plan(periods, sqlstats).select(
        *REPORT_KEY,
        "instance_number",
        "sql_id",
        "plan_hash_value",
        "begin_snap",
        "end_snap",
        *MEASURES,
        "elapsed_s_per_exec",
        _file_name_column(
            "awr", ["db_unique_name", "con_name", "instance_number"], extension
        ),
    )


def summarize_statement_workload(
    periods: DataFrame, sqlstats: DataFrame, sql_id: str, extension: str = ".html"
) -> DataFrame:
    """Aggregate one statement by container, instance and plan, and add each instance's report file name."""
    return _aggregate_by_plan(
        periods, sqlstats.filter(F.col("sql_id") == sql_id)
    ).select(
        *REPORT_KEY,
        "instance_number",
        "plan_hash_value",
        "begin_snap",
        "end_snap",
        *MEASURES,
        "elapsed_s_per_exec",
        "gets_per_exec",
        _file_name_column(
            "awrsql_report", ["sql_id", "con_name", "instance_number"], extension
        ),
    )


def cluster_workload(
    periods: DataFrame, sqlstats: DataFrame, extension: str = ".html"
) -> DataFrame:
    """Aggregate by container and statement across all instances, and add each statement's percentage of elapsed time."""
    statement_totals_df = (
        get_period_intervals(periods, sqlstats, *_LABEL_COLUMNS)
        .groupBy(*HISTORY, *_LABEL_COLUMNS, "sql_id")
        .agg(
            F.count_distinct("instance_number").alias("instance_count"),
            F.count_distinct("plan_hash_value").alias("plan_count"),
            *build_measure_aggregates(),
        )
    )
    with_pct_df = with_percent_of_total(
        checkpoint_dataframe(statement_totals_df),
        REPORT_KEY,
        "elapsed_us",
        "pct_elapsed",
        ["sql_id"],
    )
    return with_pct_df.select(
        *REPORT_KEY,
        "sql_id",
        "begin_snap",
        "end_snap",
        "instance_count",
        "plan_count",
        *MEASURES,
        "pct_elapsed",
        _file_name_column("awr_global_rac", ["db_unique_name", "con_name"], extension),
    )


def _load_inputs(
    spark: SparkSession,
    data_dir: str,
    begin_time: str,
    interval: int,
    container: str | None,
    databases: Sequence[int] | None,
) -> tuple[DataFrame, DataFrame]:
    """Load the report periods and statement history. The periods are materialized because several steps read them."""
    begin = parse_time(begin_time)
    polls, snapshots, sqlstats = read_tables(
        spark, data_dir, *HISTORY_TABLES, databases=databases
    )
    return (
        spilled(resolve_report_periods(polls, snapshots, begin, interval, container)),
        sqlstats,
    )


def write_workload_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    begin_time: str,
    interval: int = 1,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> Published:
    """Write a workload report covering `interval` snapshots for each instance of each selected container."""
    style = get_style(report_type)
    periods, sqlstats = _load_inputs(
        spark, data_dir, begin_time, interval, container, databases
    )
    report_df = instance_workload(periods, sqlstats, style.extension)
    return publish(
        INSTANCE_REPORT,
        report_df,
        "elapsed_us",
        style,
        output_dir,
        find_unreportable_containers(periods),
    )


def write_cluster_workload_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    begin_time: str,
    interval: int = 1,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> Published:
    """Write one workload report covering all instances for each selected container."""
    style = get_style(report_type)
    periods, sqlstats = _load_inputs(
        spark, data_dir, begin_time, interval, container, databases
    )
    report_df = cluster_workload(periods, sqlstats, style.extension)
    return publish(
        CLUSTER_REPORT,
        report_df,
        "elapsed_us",
        style,
        output_dir,
        find_unreportable_containers(periods),
    )


def write_statement_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    begin_time: str,
    sql_id: str,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> Published:
    """Write a report on one statement over one snapshot interval for each instance that ran it."""
    style = get_style(report_type)
    periods, sqlstats = _load_inputs(
        spark, data_dir, begin_time, 1, container, databases
    )
    report_df = summarize_statement_workload(periods, sqlstats, sql_id, style.extension)
    return publish(
        STATEMENT_REPORT,
        report_df,
        "elapsed_us",
        style,
        output_dir,
        find_unreportable_containers(periods),
    )
