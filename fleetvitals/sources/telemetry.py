"""Readers for the telemetry tables in a data directory. Each table is a file or directory named `<name>.<format>`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.sources import files
from fleetvitals.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from Parquet, ORC or JSON Lines using its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .format(file_format)
        .load(f"{data_dir}/{name}.{file_format}")
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    databases: Sequence[int] | None = None,
) -> list[DataFrame]:
    """Read multiple Parquet tables, optionally filtered to the given databases."""
    return [
        filter_by_scope(read_table(spark, data_dir, name), databases) for name in names
    ]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 10_000
) -> DataFrame:
    """Stream a Parquet table's existing and new files. With `files_per_batch=None`, a batch reads all pending files."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{files.literal_path(data_dir)}/{name}[.]parquet"
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def filter_by_scope(
    df: DataFrame, databases: Sequence[int] | None = None, container: str | None = None
) -> DataFrame:
    """Filter by database ID and case-insensitive container name.

    Works on job results as well as source tables. Spark pushes the database filter down to the scans
    unless the job has materialized an intermediate result.
    """
    conditions = {}
    if databases is not None:
        conditions["db_id"] = F.col("db_id").isin(list(databases))
    if container:
        conditions["con_name"] = F.upper("con_name") == F.upper(F.lit(container))
    for column, condition in conditions.items():
        if column not in df.columns:
            raise ValueError(f"these rows have no {column} to be narrowed by")
        df = df.filter(condition)
    return df
