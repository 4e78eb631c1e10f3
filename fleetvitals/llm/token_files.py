"""Store a corpus as a single stream of token ids, in binary shards with random access to every token.

A folder contains `shards/*.dac` and a Parquet `manifest` with each shard's offset in the stream. The
manifest is written last and readers only open the shards it lists, so a failed run exposes no partial output.

    shard: 8 bytes MAGIC, u64 document count, i64[] doc ids, i64[] token offsets (document count + 1),
           then the token ids as directly addressable codes
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.llm import addressable_codes
from fleetvitals.llm.addressable_codes import (
    CHUNK_WIDTHS,
    AddressableCodes,
    BufferReader,
    aligned,
)
from fleetvitals.llm.common.arrays import (
    to_binary_array,
    chunk_by_weight,
    lengths_to_offsets,
    run_starts,
)
from fleetvitals.llm.common.corpus import select_id_and_text
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches_by_bytes,
    workspace,
)
from fleetvitals.llm.common.tokenizing import TextEncoder, broadcast_encoder
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.common.series import Fold, aggregate_preceding_rows
from fleetvitals.sources import files

MAGIC = b"TOKDAC01"
SHARD_TOKENS = 1 << 22

_MANIFEST_SCHEMA = "shard bigint, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, bytes bigint"
# A shard id is the partition id followed by this many bits for the shard's index within the partition.
_SHARD_BITS = 20
_READ_BATCH_TOKENS = 1 << 18


def _get_shards_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", files.to_qualified_uri(spark, f"{folder}/shards"))


def _resolve_shard_path(shards_uri: str, shard_id: int) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{shards_uri}/{shard_id:012x}.dac")


class Shard:
    """A parsed shard file, exposing its `doc_ids`, per-document token `offsets`, and `tokens`."""

    def __init__(self, buffer: bytes) -> None:
        reader = BufferReader(buffer)
        if reader.take("u1", len(MAGIC)).tobytes() != MAGIC:
            raise ValueError("this is not a token shard")
        n_documents = int(reader.take("<u8", 1)[0])
        self.doc_ids = reader.take("<i8", n_documents)
        self.offsets = reader.take("<i8", n_documents + 1)
        self.tokens = AddressableCodes(reader)

    @classmethod
    def open(cls, shards_uri: str, shard_id: int) -> "Shard":
        """Open a shard. Local files are memory-mapped so only accessed pages are read; remote files are read in full."""
        filesystem, path = _resolve_shard_path(shards_uri, shard_id)
        opener = (
            pa.memory_map
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file
        )
        with opener(path) as file:
            return cls(file.read_buffer())


def _iter_shards(
    batches: Batches, encoder: TextEncoder, shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Yield the doc ids, token ids and per-document token counts of each shard. Documents never span shards."""
    buffer, buffered_tokens = [], 0
    for batch in slice_batches_by_bytes(batches):
        ids, counts = encoder.encode(batch["text"])
        buffer.append((batch["doc_id"].to_numpy(), ids, counts))
        buffered_tokens += len(ids)
        if buffered_tokens >= shard_tokens:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, buffered_tokens = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _write_shard_atomically(
    shards_uri: str, shard_id: int, parts: Sequence[bytes]
) -> int:
    """Write to a temporary file, rename it and return its size. Task retries overwrite the shard with identical bytes."""
    filesystem, path = _resolve_shard_path(shards_uri, shard_id)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        size = sum(map(stream.write, parts))
    filesystem.move(temp_path, path)
    return size


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    widths: Sequence[int] = CHUNK_WIDTHS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write the token ids of each `text`, followed by `end_id`, in `doc_id` order and return the manifest.

    A null or empty text is written as just `end_id`, and long texts are never split across shards. Rows
    with a null `doc_id` cannot be ordered and are dropped. Rows with duplicate ids are all written,
    ordered by text. Empty input gives an empty manifest, and other columns are ignored. Raises
    `FileExistsError` if the folder already contains a manifest.
    """
    spark = documents.sparkSession
    addressable_codes.validate_widths(widths)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, f"{folder}/shards")
    shards_uri = _get_shards_uri(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        first_shard_id = TaskContext.get().partitionId() << _SHARD_BITS
        for shard_id, (doc_ids, ids, counts) in enumerate(
            _iter_shards(batches, encoder.value, shard_tokens), first_shard_id
        ):
            index = np.concatenate(
                [[len(doc_ids)], doc_ids, lengths_to_offsets(counts)]
            ).astype("<i8")
            size = _write_shard_atomically(
                shards_uri,
                shard_id,
                [MAGIC, aligned(index), addressable_codes.encode(ids, widths)],
            )
            yield {
                "shard": [shard_id],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(ids)],
                "bytes": [size],
            }

    valid_documents = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    sorted_documents = valid_documents.repartitionByRange(
        "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with workspace(spark) as materialize, files.published_folder(
        spark, folder, "manifest"
    ) as manifest_path:
        shards = materialize(
            map_batches(sorted_documents, write_partition, _MANIFEST_SCHEMA)
        )
        partition_bucket = F.shiftright("shard", _SHARD_BITS + 10)
        with_offsets = aggregate_preceding_rows(
            shards,
            [],
            ["shard"],
            partition_bucket,
            start=Fold(F.sum, F.col("n_tokens")),
        )
        with_offsets.withColumn("start", coalesce_zero("start")).write.parquet(
            manifest_path
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, including its `start` offset in the token stream."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the stream, and `ids` as little-endian unsigned 32-bit integers."""
    shards_uri = _get_shards_uri(spark, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(shards_uri, entry["shard"])
            counts = np.diff(shard.offsets)
            for start, end in chunk_by_weight(counts, _READ_BATCH_TOKENS):
                ids = shard.tokens.between(shard.offsets[start], shard.offsets[end])
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": entry["start"] + shard.offsets[start:end],
                    "ids": to_binary_array(ids, counts[start:end]),
                }

    # Manifest rows are tiny but their shards are large, so fix the partition count to stop Spark coalescing by input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        read_manifest(spark, folder)
        .select("shard", "start")
        .repartition(num_partitions, "shard")
    )
    return map_batches(
        entries, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` and `doc_id` at each `position` in the stream, without decoding any other tokens.

    Null and out-of-range positions are dropped. Duplicate positions each produce a row.
    """
    shards_uri = _get_shards_uri(positions.sparkSession, folder)

    def lookup_partition(batches: Batches) -> Iterator[Columns]:
        current_shard_id = None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            local_positions = batch["place"].to_numpy()
            for start, end in pairwise([*run_starts(shard_ids), len(batch)]):
                if current_shard_id != shard_ids[start]:
                    current_shard_id = shard_ids[start]
                    shard = Shard.open(shards_uri, shard_ids[start])
                yield {
                    "position": batch["position"][start:end],
                    "token_id": shard.tokens.at(local_positions[start:end]),
                    "doc_id": shard.doc_ids[
                        np.searchsorted(
                            shard.offsets, local_positions[start:end], "right"
                        )
                        - 1
                    ],
                }

    # Split the stream into fixed-size buckets to turn the range join between positions and shards into an equi-join.
    bucket_bits = SHARD_TOKENS.bit_length()
    buckets = F.sequence(
        F.shiftright("start", bucket_bits),
        F.shiftright(F.col("start") + F.col("n_tokens") - 1, bucket_bits),
    )
    shards = read_manifest(positions.sparkSession, folder).withColumn(
        "stretch", F.explode(buckets)
    )
    bucketed_positions = positions.select(F.col("position").cast("bigint")).withColumn(
        "stretch", F.shiftright("position", bucket_bits)
    )
    joined = lookup_join(
        bucketed_positions, shards, ["stretch"], ["position"]
    ).withColumn("place", F.expr("position - start"))
    in_range = joined.filter("place >= 0 AND place < n_tokens").select(
        "position", "shard", "place"
    )
    by_shard = in_range.hint("rebalance", "shard").sortWithinPartitions("shard")
    return map_batches(
        by_shard, lookup_partition, "position bigint, token_id bigint, doc_id bigint"
    )
