"""Materialize intermediate results in shared storage so they survive executor loss."""

import re
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetvitals.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. On a single machine, else one that ends with the application."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    filesystem, temp_dir = files.resolve_hadoop_path(
        spark, "file:" + tempfile.mkdtemp(prefix="fleetvitals-")
    )
    filesystem.deleteOnExit(temp_dir)
    context.setCheckpointDir(temp_dir.toString())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that several downstream steps can read it without recomputation."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_dir(rows.sparkSession))
    return rows.checkpoint()


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spilled(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table that is deleted on application exit, and read them back.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics. Iterative joins
    need these because size estimates multiply with every iteration.
    """
    path = new_scratch_path(rows.sparkSession, "spill")
    spilled_df = write_and_read_back(rows, path)
    filesystem, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, path)
    filesystem.deleteOnExit(hadoop_path)
    return spilled_df


def spill_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Spill `rows` and collect `aggregates` as observed metrics during the write, avoiding a separate job."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return spilled(observed_df), observation.get
