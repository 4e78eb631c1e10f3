"""Incremental file ingestion: load a table's new files without opening those already loaded."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.sources import files
from fleetvitals.sources.schemas import SCHEMAS
from fleetvitals.sources.tables import AppendTable

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000


class Arrivals:
    """Tracks which files of a telemetry table have been loaded, keeping its state in `table_dir`.

    A file is identified by its path, size and modification time, so an overwritten file counts as new.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, table_dir: str):
        self._spark = spark
        self._path = f"{data_dir}/{name}.parquet"
        self._schema = SCHEMAS[name]
        manifest_schema = StructType.fromDDL(
            "path string, length bigint, changed bigint"
        )
        self._loaded = AppendTable(spark, f"{table_dir}/_loaded_files", manifest_schema)

    def pending(self) -> DataFrame:
        # The binaryFile source only lists files, without reading them, unless `content` is selected.
        listing = self._spark.read.format("binaryFile").load(self._path)
        source_files = listing.select(
            "path", "length", F.unix_millis("modificationTime").alias("changed")
        )
        return source_files.join(self._loaded.read(), source_files.columns, "left_anti")

    def record(self, loaded_files: DataFrame) -> None:
        self._loaded.append(loaded_files.coalesce(1))

    def load(
        self, load_fn: Callable[[DataFrame], None], per_step: int = FILES_PER_BATCH
    ) -> None:
        """Pass the rows of the pending files to `load_fn`, oldest first, in batches of `per_step` files.

        A batch interrupted before it is recorded is reprocessed, so `load_fn` must be idempotent.
        """
        reader = self._spark.read.schema(self._schema)
        if not files.is_file(self._spark, self._path):
            reader = reader.option("basePath", self._path)
        while (
            batch := self.pending().orderBy("changed", "path").limit(per_step).toArrow()
        ):
            load_fn(reader.parquet(*map(files.literal_path, batch["path"].to_pylist())))
            self.record(self._spark.createDataFrame(batch))
            log.info("loaded %d files of %s", len(batch), self._path)
            if len(batch) < per_step:
                return
