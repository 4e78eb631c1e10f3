"""Parquet tables maintained by batch loads and streaming jobs.

A table is a directory of numbered batches: `batch=0`, `batch=1` and so on. Each batch is written to a
hidden staging directory, committed by a rename, and immutable afterwards. A job can therefore fail at any
point and readers still see the table as of its last committed batch. Concurrent writers are not supported.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetvitals.sources import files

BATCH_COLUMN = "batch"


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct dates for partition pruning. Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


class BatchedTable:
    """Base class for the shared table layout. If set, `day_column` is the date partition column of each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column

    def batches(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in files.list_folder(self.spark, self.path)
        )
        return sorted(
            int(batch_id)
            for prefix, _, batch_id in name_parts
            if prefix == BATCH_COLUMN
        )

    def has_batch(self, batch: int) -> bool:
        return files.exists(self.spark, self._folder(batch))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch}"

    def _next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    @contextmanager
    def _publishing(self, df: DataFrame, batch: int | None) -> Iterator[str]:
        """Stage `df`, yield the staging directory for extra files, then commit it as the given or next batch."""
        batch_name = f"{BATCH_COLUMN}={self._next_batch() if batch is None else batch}"
        with files.published_folder(self.spark, self.path, batch_name) as staging_dir:
            df.select(*self.schema.names).write.parquet(
                staging_dir, partitionBy=self.day_column
            )
            yield staging_dir


class AppendTable(BatchedTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if one is given."""
        batch_ids = self.batches() if batch is None else [batch]
        return self._scan([self._folder(batch_id) for batch_id in batch_ids]).drop(
            BATCH_COLUMN
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        with self._publishing(df, batch):
            pass

    def adopt(self, folder: str) -> None:
        """Commit a directory already written in this table's layout as the next batch."""
        files.publish(self.spark, folder, self._folder(self._next_batch()))

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], days: Iterable[date] | None = None
    ) -> None:
        """Append rows whose key is not in the table yet. If `days` is given, check only those partitions."""
        existing_df = self.read()
        if days is not None:
            existing_df = existing_df.filter(F.col(self.day_column).isin(list(days)))
        self.append(df.join(existing_df, list(keys), "left_anti"))


class KeyedTable(BatchedTable):
    """A merge-on-read table in which each batch replaces all earlier rows with the same keys.

    An upsert writes only the incoming rows. Once the upserts reach the size of the last full copy, or
    there are too many, the next one compacts the table into a new full copy. This keeps reads and writes cheap.
    """

    FULL_COPY_MARKER = "_FULL_COPY"
    MIN_BATCHES_PER_COPY = 8
    MAX_BATCHES_PER_COPY = 500

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest rows for each key, optionally restricted to the keys in `matching`."""
        folders = self._live_folders()
        df = self._scan(folders)
        if matching is not None:
            df = df.join(matching.select(*self.keys).distinct(), self.keys, "left_semi")
        return (self._newest(df) if len(folders) > 1 else df).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        folders = self._live_folders()
        should_compact = self._copy_is_due(folders)
        if should_compact:
            incoming_df = df.select(
                *self.schema.names, F.lit(self._next_batch()).alias(BATCH_COLUMN)
            )
            df = self._newest(incoming_df.unionByName(self._scan(folders)))
        with self._publishing(df, batch) as staging_dir:
            if should_compact:
                files.make_marker(self.spark, f"{staging_dir}/{self.FULL_COPY_MARKER}")

    def superseded_folders(self) -> list[str]:
        """List batch directories that new readers no longer need. Cleanup is left to the storage retention policy."""
        live_folders = set(self._live_folders())
        return [
            folder
            for folder in map(self._folder, self.batches())
            if folder not in live_folders
        ]

    def _live_folders(self) -> list[str]:
        """Return the directories of the latest full copy and all subsequent batches."""
        folders = []
        for folder in map(self._folder, reversed(self.batches())):
            folders.append(folder)
            if files.exists(self.spark, f"{folder}/{self.FULL_COPY_MARKER}"):
                break
        return folders[::-1]

    def _copy_is_due(self, folders: Sequence[str]) -> bool:
        if len(folders) < self.MIN_BATCHES_PER_COPY:
            return False
        base_size, *upsert_sizes = (
            files.size(self.spark, folder) for folder in folders
        )
        return (
            sum(upsert_sizes) >= base_size or len(folders) >= self.MAX_BATCHES_PER_COPY
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return df.withColumn("_age", batch_rank).filter(F.col("_age") == 1)


class DailyTable(BatchedTable):
    """A table partitioned by day, in which each batch overwrites whole partitions."""

    def _day_folders(self) -> list[tuple[str, str]]:
        """Return the name and path of every version of each partition, oldest first."""
        return [
            (name, f"{folder}/{name}")
            for folder in map(self._folder, self.batches())
            for name in files.list_folder(self.spark, folder)
            if name.startswith(f"{self.day_column}=")
        ]

    def read(self) -> DataFrame:
        return self._scan(list(dict(self._day_folders()).values())).drop(BATCH_COLUMN)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        return self.read().filter(F.col(self.day_column).isin(list(days)))

    def superseded_folders(self) -> list[str]:
        """List partition versions that new readers no longer need. Cleanup is left to the storage retention policy."""
        versions = self._day_folders()
        latest_paths = dict(versions)
        return [path for name, path in versions if path != latest_paths[name]]

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in `df`, plus those in `days` even if `df` has no rows for them."""
        with self._publishing(df, None) as staging_dir:
            for day in days:
                files.make_folder(self.spark, f"{staging_dir}/{self.day_column}={day}")
