"""Helpers to run NumPy code on executors in size-bounded Arrow batches and materialize the results."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain, count
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.llm.common.arrays import chunk_by_weight, run_starts
from fleetvitals.scratch import get_scratch_dir, write_and_read_back
from fleetvitals.shipping import ship_library
from fleetvitals.sources import files

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]
MaterializeFn = Callable[[DataFrame], DataFrame]

# Text is processed in slices that fit the CPU cache. A row's index within its slice fits in ROW_BITS bits.
SLICE_BYTES = 1 << 19
ROW_BITS = 13
BATCH_BYTES = 4 << 20
NARROW_BATCH_ROWS = 1 << 15

_SUM_PARTITIONS = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_NO_BYTE_LIMIT = 2**31 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session and config key: the number of active overrides, and the value before the first override.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_confs: dict[tuple[SparkSession, str], str | None] = {}
_conf_lock = Lock()


def _release_memory() -> None:
    """Release unused memory to the OS. Arrow's memory pool would otherwise retain it for later steps."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield column dictionaries matching `schema`.

    Sets a small batch byte limit for the rest of the session, unless one is already configured. A
    running task holds several off-heap copies of a batch, and larger batches are no faster.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is not None:
            for columns in func(chain([first_batch], batches)):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches_by_bytes(
    batches: Batches, target_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches into slices with about `target_bytes` in a text or binary `column`. Values are never split."""
    for batch in batches:
        weights = pc.binary_length(batch[column]).fill_null(0).to_numpy() + (
            target_bytes >> ROW_BITS
        )
        yield from (
            batch[start:end] for start, end in chunk_by_weight(weights, target_bytes)
        )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each size-bounded slice of a DataFrame with a `text` column."""
    return map_batches(
        df, lambda batches: map(func, slice_batches_by_bytes(batches)), schema
    )


def rebatch_by_group(batches: Batches, key: str, min_rows: int) -> Batches:
    """Rebatch input sorted by `key`, ending each batch at the first group boundary at or after `min_rows` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_starts = run_starts(combined[key].to_numpy())
        start = 0
        while (group_index := np.searchsorted(group_starts, start + min_rows)) < len(
            group_starts
        ):
            yield combined[start : group_starts[group_index]]
            start = group_starts[group_index]
        pending = [combined[start:]]
    yield from pending


def sum_partition_arrays(
    df: DataFrame,
    partition_func: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type = float,
) -> np.ndarray:
    """Return the element-wise sum of the length-`size` arrays that `partition_func` computes per partition.

    The arrays are split into chunks that are summed by separate tasks, so only the final sum is collected.
    Chunks are summed in double precision and deserialized one at a time into a result of type `dtype`.
    """
    bounds = np.linspace(0, size, min(size, _SUM_PARTITIONS) + 1).astype(int)
    schema = "part int, numbers binary"

    def serialize_chunks(chunks: Mapping[int, np.ndarray]) -> Iterator[Columns]:
        compressed = [
            pa.compress(chunk.astype(np.float64).tobytes(), "lz4", asbytes=True)
            for chunk in chunks.values()
        ]
        yield {"part": list(chunks), "numbers": compressed}

    def deserialize_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            chunk_id = row["part"]
            yield chunk_id, np.frombuffer(
                pa.decompress(
                    row["numbers"], 8 * (bounds[chunk_id + 1] - bounds[chunk_id]), "lz4"
                )
            )

    def sum_chunks(batches: Batches) -> dict[int, np.ndarray]:
        totals = defaultdict(float)
        for chunk_id, values in deserialize_chunks(batches):
            totals[chunk_id] += values
        return totals

    partials = map_batches(
        df,
        lambda batches: serialize_chunks(
            dict(enumerate(np.split(partition_func(batches), bounds[1:-1])))
        ),
        schema,
    )
    sums = map_batches(
        partials.repartition("part"),
        lambda batches: serialize_chunks(sum_chunks(batches)),
        schema,
    )
    total = np.zeros(size, dtype)
    for chunk_id, values in deserialize_chunks(sums.toArrow().to_batches()):
        total[bounds[chunk_id] : bounds[chunk_id + 1]] = values
    return total


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a Spark config. Jobs may overlap in any order, so only the last to exit restores it."""
    key = spark, name
    with _conf_lock:
        _original_confs.setdefault(key, spark.conf.get(name, None))
        spark.conf.set(name, value)
        _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                if (original_value := _original_confs.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count, for steps run in this context that send Python only a few numbers per row.

    A row limit is enough to bound such batches. With a byte limit, Spark would recompute the size of
    every column after each row, which costs nearly as much as writing the row.
    """
    with _override_conf(spark, _BATCH_BYTES_CONF, _NO_BYTE_LIMIT), _override_conf(
        spark, _BATCH_ROWS_CONF, NARROW_BATCH_ROWS
    ):
        yield


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame in the shared scratch directory until the context exits.

    Losing an executor then recomputes at most one step. A step's shuffle files are deleted once it is
    materialized, so only one step's are on disk at a time. Use `spilled` for results that must outlive the context.
    """
    _release_memory()
    step_ids = count()
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, True), files.staging_folder(
        spark, get_scratch_dir(spark)
    ) as staging_dir:
        yield lambda df: write_and_read_back(df, f"{staging_dir}/step-{next(step_ids)}")
