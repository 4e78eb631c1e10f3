"""Active Session History (ASH) reports: session activity by wait event and statement over a time range."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.times import timestamp_lit
from fleetvitals.operators.common.joins import with_percent_of_total
from fleetvitals.operators.sessions.activity import deduplicate_samples, is_active
from fleetvitals.operators.statements.snapshots import format_range_label
from fleetvitals.reports.arguments import parse_time
from fleetvitals.reports.publishing import Published, ReportKind, publish
from fleetvitals.reports.rendering import get_style
from fleetvitals.scratch import checkpoint_dataframe
from fleetvitals.sources.schemas import CONTAINER_KEY
from fleetvitals.sources.telemetry import filter_by_scope, read_tables

ACTIVITY_REPORT = ReportKind("ASH", "Active session report")
WAIT_KEY = ("wait_class", "event", "sql_id")


class ActivityRange(NamedTuple):
    """A time range from `begin` (inclusive) to `end` (exclusive), optionally restricted to one container."""

    begin: datetime
    end: datetime
    container: str | None = None

    @classmethod
    def parse(
        cls, begin_time: str, end_time: str, container: str | None = None
    ) -> Self:
        begin = parse_time(begin_time)
        end = parse_time(end_time)
        if end <= begin:
            raise ValueError(
                f"the end time {end_time} is not after the begin time {begin_time}"
            )
        return cls(begin, end, container)

    def active(self, samples: DataFrame) -> DataFrame:
        in_range = (F.col("sample_ts") >= timestamp_lit(self.begin)) & (
            F.col("sample_ts") < timestamp_lit(self.end)
        )
        return filter_by_scope(
            samples.filter(in_range & is_active()), container=self.container
        )

    def file_name(self, scope_label: Column, extension: str) -> Column:
        label = format_range_label(timestamp_lit(self.begin), timestamp_lit(self.end))
        return F.concat(
            F.lit("ashrpt_"), scope_label, F.lit("_"), label, F.lit(extension)
        ).alias("file_name")

    def instance_file_name(self, extension: str) -> Column:
        scope_label = F.concat_ws(
            "_", F.lit("inst"), "inst_id", F.lit((self.container or "").upper())
        )
        return self.file_name(scope_label, extension)

    def cluster_file_name(self, extension: str) -> Column:
        return self.file_name(F.concat(F.lit("global_"), "con_name"), extension)


def instance_activity(
    samples: DataFrame, chosen: ActivityRange, extension: str = ".html"
) -> DataFrame:
    """Count active samples and sessions per instance, wait and statement, with the percentage of instance activity."""
    instance_key = ["db_id", "inst_id"]
    waits = (
        deduplicate_samples(chosen.active(samples), "serial_no", *WAIT_KEY)
        .groupBy(*instance_key, *WAIT_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("sid", "serial_no").alias("sessions"),
        )
    )
    shares = with_percent_of_total(
        checkpoint_dataframe(waits), instance_key, "samples", "pct_activity", WAIT_KEY
    )
    return shares.select("*", chosen.instance_file_name(extension))


def cluster_activity(
    samples: DataFrame, chosen: ActivityRange, extension: str = ".html"
) -> DataFrame:
    """Count active samples and sessions per container, wait and statement across all instances.

    Background sessions have no container and are excluded.
    """
    per_instance = (
        deduplicate_samples(
            chosen.active(samples).filter(F.col("con_name").isNotNull()),
            "serial_no",
            "con_name",
            *WAIT_KEY,
        )
        .groupBy(*CONTAINER_KEY, *WAIT_KEY, "inst_id")
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("sid", "serial_no").alias("sessions"),
        )
    )
    waits = per_instance.groupBy(*CONTAINER_KEY, *WAIT_KEY).agg(
        F.sum("samples").alias("samples"),
        F.count("*").alias("instance_count"),
        F.sum("sessions").alias("sessions"),
    )
    shares = with_percent_of_total(
        checkpoint_dataframe(waits), CONTAINER_KEY, "samples", "pct_activity", WAIT_KEY
    )
    return shares.select("*", chosen.cluster_file_name(extension))


def write_activity_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    begin_time: str,
    end_time: str,
    cluster_wide: bool = False,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> Published:
    """Write one ASH report per instance, or per container if `cluster_wide` is set."""
    style = get_style(report_type)
    activity_range = ActivityRange.parse(begin_time, end_time, container)
    summarize = cluster_activity if cluster_wide else instance_activity
    (samples,) = read_tables(spark, data_dir, "session_samples", databases=databases)
    report_df = summarize(samples, activity_range, style.extension)
    return publish(ACTIVITY_REPORT, report_df, "samples", style, output_dir)
