"""Write screens as delimited text, one folder per screen, as a resumable one-off export or a repeated overwrite."""

import re
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.scratch import spill_with_metrics
from fleetvitals.sources import files
from fleetvitals.sources.delimited import (
    RECORDS_PER_FILE,
    format_header_line,
    read_delimited,
    format_record_line,
    write_delimited,
)
from fleetvitals.sources.documents import write_documents

_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)\.csv")

# Screens are sorted by database or host, then by poll time and container.
_LEADING_SORT_COLUMNS = (
    "db_id",
    "host_name",
    "captured_at",
    "sample_ts",
    "polled_at",
    "con_name",
)
# Secondary sort keys per screen; a '-' prefix means descending. Unlisted screens sort in column order.
DISPLAY_ORDER = {
    "archive_hourly": ("switch_date", "thread_no"),
    "backup_report": ("start_time",),
    "data_file_layout": ("con_id", "tablespace_name", "file_id"),
    "failed_job_runs": ("log_date",),
    "invalid_object_details": ("owner", "object_type", "object_name"),
    "parallel_sessions": ("qc_sid", "-px_role", "server_set"),
    "scheduler_job_status": ("last_start_date",),
    "sql_exec_history": ("dbid", "sql_id", "snap_id", "instance_number"),
    "table_statistics": ("table_name", "list_rank"),
    "tablespace_utilization": ("-used_pct_of_max",),
    "temp_sessions": ("inst_id", "-temp_mb"),
}


def sort_for_display(name: str, rows: DataFrame) -> DataFrame:
    """Sort a job's result in display order. Sizes and timestamps sort by value, with nulls last."""
    leading_columns = [
        column for column in _LEADING_SORT_COLUMNS if column in rows.columns
    ]
    sort_keys = dict.fromkeys(
        [*leading_columns, *DISPLAY_ORDER.get(name, ()), *rows.columns]
    )
    return rows.orderBy(
        *(
            F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc_nulls_last(c)
            for c in sort_keys
        )
    )


def write_screens(
    spark: SparkSession,
    screens: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
    arguments: object,
    counted_by: Mapping[str, str],
) -> DataFrame:
    """Concurrently write the screens missing from `output_dir`, and return record counts from all screens' files.

    A section's folder is published only once it is complete. Counts are grouped by `section` and the
    columns in `counted_by`, which maps column names to types. Columns that a screen lacks are treated as null.
    """
    files.claim_folder(spark, output_dir, arguments)

    def write_and_read_screen(name: str) -> DataFrame:
        df = screens[name]()
        if not files.exists(spark, f"{output_dir}/{name}"):
            with files.published_folder(spark, output_dir, name) as staging_dir:
                write_delimited(df, staging_dir)
        group_columns = (
            (
                F.col(column)
                if column in df.columns
                else F.lit(None).cast(data_type).alias(column)
            )
            for column, data_type in counted_by.items()
        )
        return read_delimited(spark, f"{output_dir}/{name}", df.schema).select(
            F.lit(name).alias("section"), *group_columns
        )

    records_df = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, (partial(write_and_read_screen, name) for name in screens)
        ),
    )
    return records_df.groupBy("section", *counted_by).agg(
        F.count("*").alias("row_count")
    )


def replace_screens(
    spark: SparkSession, screens: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each screen's files in `output_dir` and return the materialized screens.

    File names are fixed, and each screen is hash-partitioned across at least as many files as before.
    Every old file is therefore replaced by a complete new one, leaving no stale files to delete.
    """

    def render_screen(name: str) -> tuple[DataFrame, DataFrame]:
        df, metrics = spill_with_metrics(screens[name], rows=F.count("*"))
        existing_parts = filter(
            None,
            map(
                _PART_FILE_PATTERN.fullmatch,
                files.list_folder(spark, f"{output_dir}/{name}"),
            ),
        )
        num_files = max(
            1,
            -(-metrics["rows"] // RECORDS_PER_FILE),
            *(int(part[1]) + 1 for part in existing_parts),
        )
        headers_df = spark.range(num_files, numPartitions=1).select(
            "id", F.lit(0), F.lit(format_header_line(df))
        )
        records_df = df.select(
            F.pmod(F.hash("*"), F.lit(num_files)), F.lit(1), format_record_line()
        )
        fragments_df = headers_df.union(records_df).toDF("part", "place", "text")
        return df, fragments_df.withColumn(
            "path", F.format_string(f"{name}/part-%05d.csv", "part")
        )

    screen_dfs, fragment_dfs = zip(
        *run_concurrently(spark, (partial(render_screen, name) for name in screens)),
        strict=True,
    )
    write_documents(
        reduce(DataFrame.union, fragment_dfs), output_dir, ["place", "text"]
    )
    return dict(zip(screens, screen_dfs, strict=True))
