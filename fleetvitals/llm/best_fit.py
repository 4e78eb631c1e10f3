"""Best-fit decreasing bin packing of pieces into sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed independently.
Dual-feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences a
partition needs. A partition that meets its bound is certified optimal. Those with an optimality gap
keep their full sequences and shuffle the rest for repacking, which never makes the result worse.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import lengths_to_offsets
from fleetvitals.operators.common.groups import has_oversized_group
from fleetvitals.scratch import spilled
from fleetvitals.shipping import ship_library

CAPACITY = 4096
PIECES_PER_PARTITION = 1 << 16
MAX_EXCHANGES = 6

# Maximum number of steps into which the dual-feasible rounding functions divide the capacity.
_MAX_STEPS = 20
# A sequence id holds the partition id in its high bits and the index within the partition in this many low bits.
_SEQUENCE_BITS = 32
_PLACEMENT_SCHEMA = """partition bigint, row bigint, lot bigint, length bigint, sequence_id bigint, offset bigint,
    offered boolean, lower_bound bigint"""


class PackingResult(NamedTuple):
    """The packed `pieces`, the number of `sequences` used, and a `lower_bound` on that number for any packing.

    `certificates` has one row per packed partition: its `exchange` round (0 for the initial
    partitioning), its `pieces`, `sequences` and `lower_bound`, and whether the last two are equal (`certified`).
    """

    pieces: DataFrame
    certificates: DataFrame
    sequences: int
    lower_bound: int


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each of the descending `lengths` to the fullest sequence it fits in, or a new one; return the ids."""
    free_capacities: list[int] = []
    sequences_by_free_capacity: defaultdict[int, list[int]] = defaultdict(list)
    sequence_ids, num_sequences = [], 0
    for length in lengths.tolist():
        index = bisect_left(free_capacities, length)
        if index == len(free_capacities):
            sequence_id = num_sequences
            free_capacity = capacity
            num_sequences = num_sequences + 1
        else:
            free_capacity = free_capacities[index]
            sequence_id = sequences_by_free_capacity[free_capacity].pop()
            if not sequences_by_free_capacity[free_capacity]:
                del free_capacities[index]
        sequence_ids.append(sequence_id)
        if remaining := free_capacity - length:
            if not sequences_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            sequences_by_free_capacity[remaining].append(sequence_id)
    return np.array(sequence_ids, np.int64)


def lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of sequences needed for `histogram[length]` pieces of each length.

    The last index of `histogram` is the capacity. A dual-feasible function transforms lengths so that
    any pieces that fit in one sequence still do. The sum of the transformed lengths, rounded up to whole
    sequences, is therefore a lower bound. This evaluates the identity and step-rounding functions, each
    with every threshold: a piece shorter than the threshold counts as zero, while a piece that leaves
    less free capacity than the threshold counts as a full sequence.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    dual_feasible_functions = [lengths]
    for steps in range(2, _MAX_STEPS + 1):
        whole_steps, remainder = np.divmod(steps * lengths, capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, (steps - 1) * lengths, whole_steps * capacity)
        )
    large_piece_counts = (
        histogram.sum() - lengths_to_offsets(histogram)[capacity + 1 - thresholds]
    )

    def compute_bound(weights: np.ndarray) -> int:
        prefix_sums = lengths_to_offsets(weights * histogram)
        return int(
            (
                large_piece_counts
                - (prefix_sums[thresholds] - prefix_sums[capacity + 1 - thresholds])
                // weights[capacity]
            ).max()
        )

    return max(map(compute_bound, dual_feasible_functions))


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition and flag the sequences to repack. Keep the previous assignment if it uses fewer sequences."""
    pieces = pieces.sort_by(
        [("length", "descending"), ("lot", "ascending"), ("row", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    previous_ids = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    sequence_ids = min(best_fit_decreasing(lengths, capacity), previous_ids, key=np.max)
    sequence_lengths = np.bincount(sequence_ids, lengths).astype(np.int64)
    bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
    repack_mask = sequence_lengths < capacity
    if len(sequence_lengths) == bound:
        # Even a certified partition can have an underfilled sequence to merge with those of other partitions.
        repack_mask &= np.arange(len(sequence_lengths)) == sequence_lengths.argmin()
    order = np.argsort(sequence_ids, kind="stable")
    offsets = np.zeros_like(lengths)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(sequence_lengths)[sequence_ids[order]]
    )
    return pa.table(
        {
            **{name: pieces[name] for name in ("partition", "row", "lot", "length")},
            "sequence_id": pieces["partition"].to_numpy() << _SEQUENCE_BITS
            | sequence_ids,
            "offset": offsets,
            "offered": repack_mask[sequence_ids],
            "lower_bound": np.full(len(pieces), bound),
        }
    )


def _length_histogram(lengths_df: DataFrame, capacity: int) -> np.ndarray:
    counts = dict(
        lengths_df.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces are not between 1 and {capacity} tokens long"
        )
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def _summarize_partitions(exchange: int, packed_df: DataFrame) -> DataFrame:
    num_sequences = F.count_if(F.col("offset") == 0)
    bound = F.max("lower_bound")
    return packed_df.groupBy(F.lit(exchange).alias("exchange"), "partition").agg(
        F.count("*").alias("pieces"),
        num_sequences.alias("sequences"),
        bound.alias("lower_bound"),
        (num_sequences == bound).alias("certified"),
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Assign each piece a `sequence_id` and an `offset` within it. Offsets are contiguous; sequence ids are not.

    `pieces` has `doc_id`, `start` and `length`, as produced by `packing.tokenize_and_chunk`. Pieces are
    never split further. Each task holds about `partition_pieces` lengths. Exchange rounds stop when the
    overall packing meets its lower bound, a round saves no sequences, only one partition remains, or
    `max_exchanges` is reached. Every piece has a valid placement after each round.

    A hash of `doc_id` and `start` partitions the pieces and breaks ties between equal lengths, so the
    result is independent of the input partitioning. Duplicate rows and null ids are all placed; if the
    key is heavily skewed, the input row position is hashed instead. Empty input gives empty output.
    Other columns are passed through, except that any existing `sequence_id` or `offset` is replaced.
    Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    if min(capacity, partition_pieces, max_exchanges + 1) < 1:
        raise ValueError(
            "capacity and partition_pieces must be positive, and max_exchanges not negative"
        )
    ship_library(pieces.sparkSession)
    indexed_columns = F.struct("*").alias(
        "piece"
    ), F.monotonically_increasing_id().alias("row")
    indexed_df = spilled(pieces.drop("sequence_id", "offset").select(*indexed_columns))
    lengths_df = indexed_df.select(
        "row",
        F.col("piece.length").cast("bigint").alias("length"),
        "piece.doc_id",
        "piece.start",
    )
    histogram = _length_histogram(lengths_df, capacity)
    is_skewed = has_oversized_group(
        lengths_df, ["doc_id", "start"], max(partition_pieces // 16, 1)
    )
    piece_hash = F.xxhash64("row") if is_skewed else F.xxhash64("doc_id", "start")

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity)

    bound = lower_bound(histogram)
    num_sequences = int(histogram.sum())
    pending_df = lengths_df.select(
        "row", piece_hash.alias("lot"), "length", F.col("row").alias("sequence_id")
    )
    pending_counts = {"pieces": num_sequences, "sequences": num_sequences}
    partition_key = F.col("lot")
    first_partition_id, round_dfs = 0, []
    while True:
        num_partitions = max(-(-pending_counts["pieces"] // partition_pieces), 1)
        partitioned_df = pending_df.withColumn(
            "partition",
            first_partition_id + F.pmod(partition_key, F.lit(num_partitions)),
        )
        packed_df = spilled(
            partitioned_df.groupBy("partition").applyInArrow(pack, _PLACEMENT_SCHEMA)
        )
        round_dfs.append(packed_df)
        is_sequence_start = F.col("offset") == 0
        round_sequence_count, *next_pending_counts = packed_df.agg(
            *map(
                F.count_if,
                (is_sequence_start, "offered", is_sequence_start & F.col("offered")),
            )
        ).first()
        sequences_saved = pending_counts["sequences"] - round_sequence_count
        num_sequences -= sequences_saved
        pending_counts = dict(zip(pending_counts, next_pending_counts, strict=True))
        if (
            num_sequences == bound
            or not sequences_saved
            or num_partitions == 1
            or len(round_dfs) > max_exchanges
        ):
            break
        pending_df = packed_df.filter("offered").select(*pending_df.columns)
        first_partition_id = first_partition_id + num_partitions
        partition_key = F.xxhash64("sequence_id")

    placements_df = reduce(
        DataFrame.union,
        [
            *(round_df.filter(~F.col("offered")) for round_df in round_dfs[:-1]),
            round_dfs[-1],
        ],
    )
    result_df = indexed_df.join(
        placements_df.select("row", "sequence_id", "offset"), "row"
    ).select("piece.*", "sequence_id", "offset")
    certificates_df = reduce(
        DataFrame.union,
        (
            _summarize_partitions(*indexed_round)
            for indexed_round in enumerate(round_dfs)
        ),
    )
    return PackingResult(result_df, certificates_df, num_sequences, bound)
