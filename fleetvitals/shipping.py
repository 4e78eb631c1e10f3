"""Distribute this library to executors so that jobs running Python there can import it."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources import files

_ARCHIVE_NAME = "fleetvitals-tasks.zip"
_SHIP_LOCK = Lock()


def _build_archive(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per application, unless it was loaded from an archive Spark already ships."""
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        filesystem, archive_path = files.resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
        )
        stream = filesystem.create(archive_path)
        stream.write(_build_archive(package_dir))
        stream.close()
        filesystem.deleteOnExit(archive_path.getParent())
        spark.sparkContext.addPyFile(archive_path.toString())
