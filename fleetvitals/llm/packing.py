"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of chunk lengths, whose size depends only on the
sequence length. The plan gives the number of sequences for each pattern of lengths. Chunks are then
ranked within each length, and each rank maps to one slot in one sequence.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.llm.common.arrays import (
    to_binary_array,
    lengths_to_row_indices,
    concat_ranges,
)
from fleetvitals.llm.common.corpus import select_id_and_text
from fleetvitals.llm.common.tasks import Columns, map_texts
from fleetvitals.llm.common.tokenizing import ID_TYPE, broadcast_encoder
from fleetvitals.operators.common.series import Fold, aggregate_preceding_rows
from fleetvitals.scratch import spilled

CAPACITY = 2048

# Rank each length across this many partitions to avoid skew: a third of all chunks may have the same length.
_RANK_PARTITIONS = 4096
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout of (length, repeats) `runs` totalling `filled` tokens, and the number of `sequences` that use it."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, num_sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs with room, opening new packs as needed.

    Each length splits at most one pattern or opens at most two, so there are at most 2 * `capacity` patterns.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            if num_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            remaining -= num_assigned
        # No existing pack has room, so fill each new pack with as many chunks of this length as fit.
        max_repeats = capacity // length
        for repeats, num_sequences in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(repeats * length, ((length, repeats),), num_sequences),
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with the range of chunk ranks assigned to each run of each pattern.

    A pattern has fewer than sqrt(2 * capacity) runs, so the table size is bounded regardless of corpus size.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.sequences
            rows.append(
                (length, next_rank[length], end_rank, repeats, first_sequence, offset)
            )
            next_rank[length] = end_rank
            offset += repeats * length
        first_sequence += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    cache_share: float = 1,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result only if it exceeds `capacity` tokens.

    Returns `doc_id`, `start` (the chunk's token offset in its document), `length`, `doc_tokens` and
    `ids` as little-endian unsigned 32-bit integers. A null or empty text produces only `end_id`. Rows with
    a null or duplicate id are kept. Empty input gives empty output, and other columns are ignored.
    A `cache_share` below 1 reduces word cache memory at the cost of speed, without changing the result.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_file, end_id, cache_share
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, token_counts = encoder.value.encode(batch["text"])
        chunk_counts = -(-token_counts // capacity)
        row_indices = lengths_to_row_indices(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(token_counts[row_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[row_indices],
            "ids": to_binary_array(token_ids, lengths),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(select_id_and_text(documents), chunk_batch, schema)


def pack_pieces(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Chunks of equal `length` are assigned slots in an order determined by `doc_id` and `start`;
    duplicate rows each get a slot. Other columns are preserved, but existing `sequence_id` and `offset`
    columns are replaced. Raises ValueError if a length is null or not between 1 and `capacity`.

    The chunks are materialised first, so texts are tokenized once and the plan matches the rows being packed.
    """
    chunks = spilled(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} tokens long"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )

    keyed_chunks = chunks.select(
        "length", "doc_id", "start", F.struct("*").alias("piece")
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(_RANK_PARTITIONS))
    ranked = aggregate_preceding_rows(
        keyed_chunks, ["length"], ["doc_id", "start"], salt, rank=Fold(F.sum, F.lit(1))
    )
    slot_index = coalesce_zero("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (coalesce_zero("rank") < F.col("end_rank")))
        .select(
            "piece.*",
            (F.col("first_sequence") + F.floor(slot_index / F.col("repeats"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_index % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and the `doc_ids` and `lengths` of its chunks.

    Sequences are padded to `capacity` unless their token count is a power of two, which already batches well.
    Null and duplicate document ids are kept, empty input gives empty output, and other columns are ignored.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_byte_length = (
        F.when(F.bit_count("filled") == 1, F.col("filled")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").cast("int").alias("filled"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(
                concatenated_ids,
                padded_byte_length,
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
        )
    )
