"""Export of the advisor (ADDM) findings that a database stores after each snapshot."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.times import format_time
from fleetvitals.operators.statements.snapshots import LABEL_INSTANCE, resolve_snapshot
from fleetvitals.reports.arguments import parse_time
from fleetvitals.reports.periods import REPORT_KEY, select_containers
from fleetvitals.reports.publishing import Published, ReportKind, list_missing
from fleetvitals.scratch import checkpoint_dataframe, spilled
from fleetvitals.sources.documents import write_documents
from fleetvitals.sources.schemas import HISTORY
from fleetvitals.sources.telemetry import read_tables

ADVISOR_REPORT = ReportKind("ADDM", "Advisor report")

# Which findings to export: per-instance, cluster-wide, or both.
FindingsScope = Literal["instances", "cluster", "both"]


def resolve_advisor_tasks(
    database_polls: DataFrame,
    snapshots: DataFrame,
    at: datetime,
    findings: FindingsScope,
    container: str | None = None,
) -> DataFrame:
    """Resolve the advisor task names for the snapshot that covers `at`; null if that snapshot is missing."""
    if findings not in get_args(FindingsScope):
        raise ValueError(
            f"findings must be one of {get_args(FindingsScope)}, not {findings!r}"
        )
    label = F.concat(
        format_time(F.col("begin_interval_time"), "yyyyMMdd_HHmm_"),
        format_time(F.col("end_interval_time"), "HHmm"),
    )
    covering_snapshots = (
        snapshots.filter(F.col("instance_number") == LABEL_INSTANCE)
        .join(
            resolve_snapshot(snapshots, at).withColumnRenamed("begin_snap", "snap_id"),
            [*HISTORY, "snap_id"],
        )
        .select(*HISTORY, "snap_id", label.alias("label"))
        .distinct()
    )
    null_inst_id = F.array(F.lit(None).cast("int"))
    ids_by_scope = {
        "instances": F.col("inst_ids"),
        "cluster": null_inst_id,
        "both": F.concat("inst_ids", null_inst_id),
    }
    inst_label = F.coalesce(F.col("inst_id").cast("string"), F.lit("ALL_INST"))
    task_name = F.concat(
        F.lit("ADDM:"), F.concat_ws("_", "dbid", "inst_id"), F.lit("_"), "snap_id"
    )
    file_name = F.concat(
        F.lit("addm_"),
        "con_name",
        F.lit("_"),
        inst_label,
        F.lit("_"),
        "label",
        F.lit(".txt"),
    )
    return (
        select_containers(database_polls, container)
        .join(covering_snapshots, list(HISTORY), "left")
        .withColumn("inst_id", F.explode(ids_by_scope[findings]))
        .select(
            *REPORT_KEY,
            task_name.alias("task_name"),
            "inst_id",
            "snap_id",
            file_name.alias("file_name"),
        )
    )


def with_stored_reports(tasks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each task's full `report` text from any snapshot of the same database; null if none contains it."""
    task_key = ["db_id", "task_name"]
    stored_tasks = snapshots.select("db_id", F.inline("advisor_tasks")).join(
        tasks, task_key, "left_semi"
    )
    reports = stored_tasks.groupBy(*task_key).agg(F.max("report").alias("report"))
    return tasks.join(reports, task_key, "left").select(*tasks.columns, "report")


def write_advisor_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    time: str,
    findings: FindingsScope = "instances",
    container: str | None = None,
    databases: Sequence[int] | None = None,
) -> Published:
    """Write the stored advisor reports for a point in time verbatim, one text file per report."""
    report_time = parse_time(time)
    polls, snapshots = read_tables(
        spark, data_dir, "database_polls", "awr_snapshots", databases=databases
    )
    requested_tasks = spilled(
        resolve_advisor_tasks(polls, snapshots, report_time, findings, container)
    )
    tasks = checkpoint_dataframe(with_stored_reports(requested_tasks, snapshots))
    found = tasks.filter(F.col("report").isNotNull())
    missing = tasks.filter(F.col("report").isNull()).drop("file_name", "report")
    written = write_documents(
        found.select(ADVISOR_REPORT.path(), F.col("report").alias("text")),
        output_dir,
        ["text"],
    )
    list_missing(ADVISOR_REPORT, missing, output_dir)
    return Published(found, written, missing)
