"""Streaming job execution, and sinks that survive a restart without losing or duplicating rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetvitals.functions.times import time_bucket_index, to_zoned_timestamp
from fleetvitals.scratch import write_and_read_back
from fleetvitals.sources import files
from fleetvitals.sources.tables import BATCH_COLUMN, AppendTable, KeyedTable

Table = AppendTable | KeyedTable

EVENT_TIME = "event_time"
# How long a key stays in the deduplication state after it arrives. Most duplicates arrive within minutes.
DEDUP_STATE_TTL = "1 hour"

# Keep state on disk rather than on the heap, and checkpoint only each batch's changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a starting query copies them."""
    defaults = dict(STATE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each partition opens its own state stores, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _QUERY_START_LOCK:
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in unset.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in unset:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to `<folder>/table` and checkpoints to `<folder>/progress`."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every`, or process the available input and stop if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _apply_state_defaults(self.spark):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def run(self, every: str | None = None) -> DataFrame:
        """Run until the query terminates, then return the table's contents."""
        self.start(every).awaitTermination()
        return self.result()


def run_concurrently(jobs: Iterable[StreamJob], every: str | None = None) -> None:
    """Run the jobs concurrently until all have terminated. If one fails, stop them all."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(every))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(5)]


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], time: str, late_limit: str | None
) -> DataFrame:
    """Deduplicate on `keys` and `time`. If `late_limit` is set, a key's state expires that long after its `time`."""
    with_event_time = rows.withColumn(EVENT_TIME, to_zoned_timestamp(F.col(time)))
    if late_limit is not None:
        with_event_time = with_event_time.withWatermark(EVENT_TIME, late_limit)
    return with_event_time.dropDuplicates(
        [EVENT_TIME, *(key for key in keys if key != time)]
    ).drop(EVENT_TIME)


def build_append_job(rows: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends `rows` to a Parquet table. The file sink's metadata log makes this exactly-once."""
    spark, path = rows.sparkSession, f"{folder}/table"
    writer = rows.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(rows.schema).parquet(path)
    )


def without_recent_repeats(
    rows: DataFrame, keys: Sequence[str], memory: str = DEDUP_STATE_TTL
) -> DataFrame:
    """Drop duplicates that arrive within `memory` of a key's first row, after which the key's state expires.

    The watermark is based on processing time, so no row is dropped as late and the state stays bounded.
    """
    watermarked = rows.withColumn(EVENT_TIME, F.current_timestamp()).withWatermark(
        EVENT_TIME, memory
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop(EVENT_TIME)


class DeduplicatedTable:
    """A Parquet table at `<folder>/table` that holds the first row per key, partitioned by the date of `time`.

    Duplicates must share the same date. No separate state is needed: incoming rows are anti-joined against
    the stored keys of the affected partitions, and published with one rename per partition. Writes are
    therefore idempotent, and a retry adds only the rows that are still missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        time: str,
    ):
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/table"
        self.schema = schema
        self.keys = list(keys)
        self.time = time
        files.make_folder(spark, self.path)

    def add(self, rows: DataFrame) -> None:
        spark = self.spark
        path = self.path
        observation = Observation()
        with_day = rows.select(
            *self.schema.names, F.col(self.time).cast("date").alias("day")
        )
        with files.staging_folder(spark, self.folder) as staging_dir:
            observed = with_day.observe(
                observation, F.collect_set(F.col("day").cast("string")).alias("days")
            )
            new_rows = write_and_read_back(
                observed, f"{staging_dir}/arrived"
            ).dropDuplicates(self.keys)
            partitions = [f"day={day}" for day in observation.get["days"]]
            if existing_paths := [
                f"{path}/{partition}"
                for partition in partitions
                if files.exists(spark, f"{path}/{partition}")
            ]:
                stored = (
                    spark.read.schema(self.schema)
                    .option("basePath", path)
                    .parquet(*existing_paths)
                )
                new_rows = new_rows.join(stored, self.keys, "left_anti").select(
                    *with_day.columns
                )
            if partitions:
                new_rows.write.partitionBy("day").parquet(f"{staging_dir}/new")
            for partition in set(partitions).intersection(
                files.list_folder(spark, f"{staging_dir}/new")
            ):
                files.publish(
                    spark,
                    f"{staging_dir}/new/{partition}",
                    f"{path}/{partition}/added={files.generate_run_name()}",
                )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


def build_deduplicated_append_job(
    rows: DataFrame, keys: Sequence[str], time: str, folder: str
) -> StreamJob:
    """Build a job that appends the first row per key to a `DeduplicatedTable`."""
    table = DeduplicatedTable(rows.sparkSession, folder, rows.schema, keys, time)
    writer = rows.writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.add(batch_df)
    )
    return StreamJob(rows.sparkSession, folder, writer, table.read)


def store_and_read_matching_rows(
    batch_df: DataFrame, batch_id: int, path: str, time: str
) -> DataFrame:
    """Append a batch to a table partitioned by hour, and return all stored rows that match it on `db_id` and `time`.

    Rows stored this way need no streaming state, however late their matches or duplicates arrive. Each
    batch reads only the affected partitions, and filters out other databases and times before any further
    shuffle. Each row carries the ID of its batch in `BATCH_COLUMN`. A replayed batch writes its rows
    twice, so downstream computations must tolerate duplicates.
    """
    spark = batch_df.sparkSession
    observation = Observation()
    rows = batch_df.withColumns(
        {
            BATCH_COLUMN: F.lit(batch_id).cast("bigint"),
            "hour": time_bucket_index(F.col(time)),
        }
    )
    metrics = (
        F.collect_set("hour").alias("hours"),
        F.min("db_id").alias("least"),
        F.max("db_id").alias("greatest"),
    )
    observed = rows.observe(observation, *metrics)
    if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        # Rebalance so each task's few late rows don't create many small files. Only AQE can split the skewed current hour.
        observed = observed.hint("rebalance", "hour")
    observed.sortWithinPartitions("hour", "db_id").write.mode("append").partitionBy(
        "hour"
    ).parquet(path)
    partition_paths = [f"{path}/hour={hour}" for hour in observation.get["hours"]]
    if not partition_paths:
        return rows.limit(0)
    stored = (
        spark.read.schema(rows.schema)
        .option("basePath", path)
        .parquet(*partition_paths)
    )
    candidates = stored.filter(
        F.col("db_id").between(observation.get["least"], observation.get["greatest"])
    )
    batch_keys = (
        candidates.filter(F.col(BATCH_COLUMN) == batch_id)
        .select("db_id", time)
        .distinct()
    )
    return candidates.join(batch_keys, batch_keys.columns, "left_semi")


def build_foreach_batch_job(
    updates: DataFrame,
    table: Table,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    """Build a job in which `process_batch` commits each batch of `updates` to `table` exactly once, under its batch ID."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id + 1):
            raise RuntimeError(
                f"{table.path} is ahead of the stream's saved progress; start again in a new folder"
            )
        if table.has_batch(batch_id):
            # The previous run stopped after committing this batch. Replay it only to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(updates.sparkSession, folder, writer, table.read)


def build_upsert_job(updates: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Build a job that upserts the updates of a streaming aggregation into a table by key."""
    table = KeyedTable(updates.sparkSession, f"{folder}/table", updates.schema, keys)
    return build_foreach_batch_job(updates, table, folder, table.upsert)
