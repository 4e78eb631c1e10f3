"""AWR comparison reports: per-statement metrics for two periods side by side."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import percent, sum_or_zero
from fleetvitals.operators.statements.history import MEASURES
from fleetvitals.operators.statements.snapshots import format_range_label
from fleetvitals.reports.arguments import parse_instances, parse_time
from fleetvitals.reports.periods import (
    HISTORY_TABLES,
    REPORT_KEY,
    is_ready,
    get_period_intervals,
    resolve_report_periods,
    find_unreportable_containers,
)
from fleetvitals.reports.publishing import Published, ReportKind, publish
from fleetvitals.reports.rendering import get_style
from fleetvitals.scratch import spilled
from fleetvitals.sources.telemetry import read_tables

INSTANCE_COMPARISON = ReportKind("AWR_DIFF", "Workload comparison")
CLUSTER_COMPARISON = ReportKind("AWR_DIFF_GLOBAL", "Cluster workload comparison")
COMPARED_MEASURES = ("executions", "elapsed_us", "buffer_gets")


class ComparisonSide(NamedTuple):
    """The start time and instances of one compared period. An empty `instances` means all instances."""

    begin: datetime
    instances: tuple[int, ...]

    def covers_instance(self) -> Column:
        return (
            F.col("instance_number").isin(*self.instances)
            if self.instances
            else F.lit(True)
        )


class Comparison(NamedTuple):
    """Two periods to compare, each spanning `interval` snapshots.

    Unless `cluster_wide` is set, each period covers a single instance, on which its snapshots must exist.
    """

    first: ComparisonSide
    second: ComparisonSide
    interval: int = 1
    cluster_wide: bool = False

    def sides(self) -> dict[int, ComparisonSide]:
        return {1: self.first, 2: self.second}


def resolve_comparison_periods(
    database_polls: DataFrame,
    snapshots: DataFrame,
    comparison: Comparison,
    container: str | None = None,
) -> DataFrame:
    """Resolve both periods for each selected container, identified by the `side` column."""
    first, second = (
        resolve_report_periods(
            database_polls,
            snapshots,
            side.begin,
            comparison.interval,
            container,
            instance=None if comparison.cluster_wide else side.instances[0],
        ).withColumns(
            {
                "side": F.lit(side_id),
                "instances": F.lit(",".join(map(str, side.instances))),
            }
        )
        for side_id, side in comparison.sides().items()
    )
    return first.unionByName(second)


def compare_workloads(
    periods: DataFrame,
    sqlstats: DataFrame,
    comparison: Comparison,
    extension: str = ".html",
) -> DataFrame:
    """Compute both periods' totals and the percent change in elapsed time per container and statement.

    The history is scanned once for both periods, which may overlap.
    """
    label = F.concat_ws(
        "_",
        "instances",
        format_range_label(F.col("begin_time"), F.col("end_time"), clock="HH"),
    )
    label_1, label_2 = (
        F.max(F.when(F.col("side") == n, label)).over(Window.partitionBy(*REPORT_KEY))
        for n in (1, 2)
    )
    prefix = "awrdiff_global_rac_" if comparison.cluster_wide else "awrdiff_"
    file_name = F.concat(
        F.lit(prefix),
        "con_name",
        F.lit("_"),
        label_1,
        F.lit("_"),
        label_2,
        F.lit(extension),
    )
    ready_periods = (
        periods.filter(is_ready())
        .withColumn("file_name", file_name)
        .dropna(subset="file_name")
    )
    side_filters = {
        n: (F.col("side") == n) & side.covers_instance()
        for n, side in comparison.sides().items()
    }
    agg_exprs = {
        f"{measure}_{side_id}": sum_or_zero(F.when(condition, F.col(MEASURES[measure])))
        for measure in COMPARED_MEASURES
        for side_id, condition in side_filters.items()
    }
    totals = (
        get_period_intervals(ready_periods, sqlstats, "con_name", "file_name", "side")
        .filter(side_filters[1] | side_filters[2])
        .groupBy(*REPORT_KEY, "file_name", "sql_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return totals.select(
        *REPORT_KEY,
        "sql_id",
        *agg_exprs,
        percent(
            F.col("elapsed_us_2") - F.col("elapsed_us_1"), F.col("elapsed_us_1")
        ).alias("elapsed_change_pct"),
        "file_name",
    )


def _publish_comparison(
    tables: Sequence[DataFrame],
    output_dir: str,
    comparison: Comparison,
    container: str | None,
    report_type: str,
) -> Published:
    polls, snapshots, sqlstats = tables
    style = get_style(report_type)
    periods = spilled(
        resolve_comparison_periods(polls, snapshots, comparison, container)
    )
    kind = CLUSTER_COMPARISON if comparison.cluster_wide else INSTANCE_COMPARISON
    report_df = compare_workloads(periods, sqlstats, comparison, style.extension)
    return publish(
        kind,
        report_df,
        "elapsed_us_2",
        style,
        output_dir,
        find_unreportable_containers(periods),
    )


def write_comparison_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_time: str,
    second_time: str,
    first_instance: int = 1,
    second_instance: int | None = None,
    interval: int = 1,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> Published:
    """Write one report per container comparing two periods, each on a single instance.

    `second_instance` defaults to `first_instance`.
    """
    first = ComparisonSide(parse_time(first_time), (first_instance,))
    second = ComparisonSide(
        parse_time(second_time),
        first.instances if second_instance is None else (second_instance,),
    )
    tables = read_tables(spark, data_dir, *HISTORY_TABLES, databases=databases)
    return _publish_comparison(
        tables, output_dir, Comparison(first, second, interval), container, report_type
    )


def write_cluster_comparison_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_time: str,
    second_time: str,
    first_instances: str = "",
    second_instances: str = "",
    interval: int = 1,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> Published:
    """Write one report per container comparing two periods, each across a list of instances.

    Instance lists are comma-separated, such as "1,2". An empty string means all instances.
    """
    first = ComparisonSide(parse_time(first_time), parse_instances(first_instances))
    second = ComparisonSide(parse_time(second_time), parse_instances(second_instances))
    comparison = Comparison(first, second, interval, cluster_wide=True)
    tables = read_tables(spark, data_dir, *HISTORY_TABLES, databases=databases)
    return _publish_comparison(tables, output_dir, comparison, container, report_type)
