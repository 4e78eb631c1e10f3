"""Standard fleet-wide report jobs. For a single container, call the writers in `fleetvitals.reports`."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.plans import defaults
from fleetvitals.reports.activity import write_activity_reports
from fleetvitals.reports.advisor import write_advisor_reports
from fleetvitals.reports.comparison import (
    write_cluster_comparison_reports,
    write_comparison_reports,
)
from fleetvitals.reports.pages import write_report_pages
from fleetvitals.reports.workload import (
    write_cluster_workload_reports,
    write_statement_reports,
    write_workload_reports,
)
from fleetvitals.scratch import new_scratch_path


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "reports")


def awr_instance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    begin_time: str = defaults.WORKING_DAY,
) -> DataFrame:
    """Write AWR workload reports for a working day, one file per container and instance."""
    folder = _folder(spark, output_dir)
    return write_workload_reports(
        spark, data_dir, folder, begin_time, defaults.WORKING_DAY_SNAPSHOTS
    ).rows


def awr_global_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    begin_time: str = defaults.WORKING_DAY,
) -> DataFrame:
    """Write cluster-wide AWR workload reports for a working day, one file per container."""
    folder = _folder(spark, output_dir)
    return write_cluster_workload_reports(
        spark, data_dir, folder, begin_time, defaults.WORKING_DAY_SNAPSHOTS
    ).rows


def awr_diff_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_time: str = defaults.DAY_BEFORE,
    second_time: str = defaults.AFTERNOON,
) -> DataFrame:
    """Write AWR reports comparing two half-day periods on instance 1."""
    return write_comparison_reports(
        spark,
        data_dir,
        _folder(spark, output_dir),
        first_time,
        second_time,
        interval=defaults.AFTERNOON_SNAPSHOTS,
    ).rows


def awr_global_diff_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_time: str = defaults.DAY_BEFORE,
    second_time: str = defaults.WORKING_DAY,
) -> DataFrame:
    """Write AWR reports comparing one working day on all instances with another on instances 1 and 2."""
    folder = _folder(spark, output_dir)
    interval = defaults.WORKING_DAY_SNAPSHOTS
    return write_cluster_comparison_reports(
        spark,
        data_dir,
        folder,
        first_time,
        second_time,
        second_instances="1,2",
        interval=interval,
    ).rows


def awr_sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    begin_time: str = defaults.WORKING_DAY,
    sql_id: str = defaults.WATCHED_STATEMENT,
) -> DataFrame:
    """Write AWR SQL reports for one statement and one snapshot interval, wherever the statement ran."""
    return write_statement_reports(
        spark, data_dir, _folder(spark, output_dir), begin_time, sql_id
    ).rows


def ash_instance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    begin_time: str = defaults.SERVICE_BEGIN,
    end_time: str = defaults.SERVICE_END,
) -> DataFrame:
    """Write ASH reports of session waits in a time range, one file per instance."""
    return write_activity_reports(
        spark, data_dir, _folder(spark, output_dir), begin_time, end_time
    ).rows


def ash_global_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    begin_time: str = defaults.THREE_DAYS_AGO,
    end_time: str = defaults.NOW,
) -> DataFrame:
    """Write cluster-wide ASH reports of session waits in a time range, one text file per container."""
    return write_activity_reports(
        spark,
        data_dir,
        _folder(spark, output_dir),
        begin_time,
        end_time,
        cluster_wide=True,
        report_type="text",
    ).rows


def addm_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time: str = defaults.WORKING_DAY,
) -> DataFrame:
    """Write the ADDM findings for a point in time, both per instance and cluster-wide."""
    return write_advisor_reports(
        spark, data_dir, _folder(spark, output_dir), time, findings="both"
    ).rows


def report_page_rendering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    begin_time: str = defaults.WORKING_DAY,
    end_time: str = defaults.WORKING_DAY_END,
    baseline_time: str = defaults.DAY_BEFORE,
    sql_id: str = defaults.WATCHED_STATEMENT,
) -> DataFrame:
    """Write full workload, comparison, statement and activity pages for a working day; return one row per page."""
    folder = _folder(spark, output_dir)
    interval = defaults.WORKING_DAY_SNAPSHOTS
    return write_report_pages(
        spark, data_dir, folder, begin_time, end_time, baseline_time, sql_id, interval
    )
