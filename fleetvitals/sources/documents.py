"""A sink for outputs such as reports that need specific file names, which Spark's part files cannot provide."""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import apply_replacements
from fleetvitals.scratch import checkpoint_dataframe
from fleetvitals.shipping import ship_library
from fleetvitals.sources import files

MAX_NAME_BYTES = 255
_FRAGMENT_SCHEMA = "path string, text string"
_FILE_NAME_ESCAPES = {"%": "%25", "/": "%2F", "\\": "%5C", ":": "%3A", "\0": "%00"}


def sanitize_file_name(name: Column) -> Column:
    """Escape a data-derived file name to prevent path traversal, and shorten it if it exceeds `MAX_NAME_BYTES`."""
    escaped = apply_replacements(name, _FILE_NAME_ESCAPES)
    shortened = F.concat_ws(
        "~", F.substring(escaped, 1, 25), F.md5(name), F.substring(escaped, -25, 25)
    )
    return F.when(F.octet_length(escaped) <= MAX_NAME_BYTES, escaped).otherwise(
        shortened
    )


def _concat_adjacent_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive fragments with the same `path` within each batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        grouped_texts = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], batch["text"]
        )
        yield pa.record_batch(
            {
                "path": path_runs.values,
                "text": pc.binary_join(
                    grouped_texts, pa.scalar("", batch["text"].type)
                ),
            }
        )


def build_sorted_blocks(pieces: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Globally sort `text` fragments and concatenate adjacent ones with the same `path` into numbered blocks.

    The sort is distributed, so the task that writes a very long document only copies a few large blocks.
    """
    ship_library(pieces.sparkSession)
    blocks_df = (
        pieces.orderBy("path", *order)
        .select("path", "text")
        .mapInArrow(_concat_adjacent_fragments, _FRAGMENT_SCHEMA)
    )
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def write_documents(
    pieces: DataFrame, folder: str, order: Sequence[Column | str]
) -> DataFrame:
    """Write one file per `path` under `folder` from its `text` fragments sorted by `order`; return `path`, `bytes`.

    Spark sorts the fragments and the executors stream them to disk, so no document is held in memory.
    Each document is written to a temporary file and moved to its final path once complete, overwriting
    any existing version. This makes task retries and reruns idempotent.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    with files.staging_folder(spark, folder) as staging_dir:
        files.make_folder(spark, staging_dir)
        staging_uri = re.sub("^s3a:", "s3:", files.to_qualified_uri(spark, staging_dir))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, staging_path = FileSystem.from_uri(staging_uri)
            blocks = (
                block
                for batch in _concat_adjacent_fragments(batches)
                for block in zip(*batch.columns, strict=True)
            )
            bytes_by_path = {}
            for path, document_blocks in groupby(
                blocks, key=lambda block: block[0].as_py()
            ):
                temp_path = f"{staging_path}/{uuid4().hex}"
                target_path = f"{dirname(staging_path)}/{path}"
                with filesystem.open_output_stream(
                    temp_path, buffer_size=1 << 16
                ) as stream:
                    bytes_by_path[path] = sum(
                        stream.write(text.as_buffer()) for _, text in document_blocks
                    )
                filesystem.create_dir(dirname(target_path))
                filesystem.move(temp_path, target_path)
            if bytes_by_path:
                yield pa.record_batch(
                    {"path": list(bytes_by_path), "bytes": list(bytes_by_path.values())}
                )

        sorted_df = (
            pieces.repartition("path")
            .sortWithinPartitions("path", *order)
            .select("path", "text")
        )
        return checkpoint_dataframe(
            sorted_df.mapInArrow(write_partition, "path string, bytes bigint")
        )
