"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_RUN_MARKER = "_RUN_"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified Hadoop path for `path`."""
    context = spark.sparkContext
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    return resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return file count, total size and modification time for change detection, or an empty tuple if `path` is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ()
    summary = filesystem.getContentSummary(hadoop_path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        filesystem.getFileStatus(hadoop_path).getModificationTime(),
    )


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file if it does not exist. The file is empty, so it cannot be partially written."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def claim_folder(spark: SparkSession, folder: str, arguments: object) -> None:
    """Mark the folder with a hash of the run's arguments and inputs, so that results from different ones are never reused."""
    marker = _RUN_MARKER + sha256(repr(arguments).encode()).hexdigest()[:16]
    if any(
        name.startswith(_RUN_MARKER) and name != marker
        for name in list_folder(spark, folder)
    ):
        raise ValueError(
            f"{folder} holds the results of other arguments or older data; choose a new folder"
        )
    make_marker(spark, f"{folder}/{marker}")


def generate_run_name() -> str:
    """Generate a unique run folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent` that Spark's readers ignore, and delete it on exit."""
    path = f"{parent}/_staging-{uuid4().hex}"
    try:
        yield path
    finally:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Move a completed staging folder to `path` with a single rename. Never overwrites an existing folder."""
    filesystem, target_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{path} was written by another run")
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(resolve_hadoop_path(spark, draft)[1], target_path):
        raise OSError(f"could not rename {draft} to {path}")


@contextmanager
def published_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path to write to, and publish it as `parent/name` on success."""
    with staging_folder(spark, parent) as staging_dir:
        yield staging_dir
        publish(spark, staging_dir, f"{parent}/{name}")
