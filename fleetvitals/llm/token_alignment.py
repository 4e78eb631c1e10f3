"""Align two tokenizations of a corpus to transfer labels, logits or embeddings between vocabularies.

`align_tokens` materializes the token groups of every document. Each A token is linked to every B token
in its group. `count_links` aggregates those links into a translation table, and `score_links` measures
how well each document agrees with such a table.
"""

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    chunk_by_weight,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_starts,
    sorted_distinct,
)
from fleetvitals.llm.common.corpus import deduplicate_by_id, select_id_and_text
from fleetvitals.llm.common.tasks import (
    ROW_BITS,
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_batches_by_bytes,
)
from fleetvitals.llm.token_groups import TokenAligner
from fleetvitals.scratch import spilled

MAX_BROADCAST_PAIRS = 1 << 21

# A pair key packs the B id into this many low bits and the A id above them.
_ID_BITS = 24
_SLICE_BYTES = 1 << 18
_LINKS_PER_BATCH = 1 << 20
_PAIR_BUFFER_SIZE = 1 << 21
# If one side of a group has more tokens than this, its repeated ids are collapsed into one weighted token each.
_SHORT_RUN_LENGTH = 16


class _AlignedTokens(NamedTuple):
    """A batch of documents: token `ids` in group order, an `is_b` flag per token, and per-document `offsets`."""

    ids: np.ndarray
    is_b: np.ndarray
    offsets: np.ndarray

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each side of each group. The A sides are at even indices."""
        starts = run_starts(self.is_b)
        return starts, np.diff(starts, append=len(self.ids))


class _TokenLinks(NamedTuple):
    """Linked id `pairs` in document order, with their `weights` and per-document `offsets`."""

    pairs: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def _pair_key() -> Column:
    return (
        F.shiftleft(F.col("a_id").cast("bigint"), _ID_BITS)
        .bitwiseOR(F.col("b_id"))
        .alias("pair")
    )


def align_tokens(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Encode each space-prefixed `text` with two vocabularies and materialize the aligned token groups.

    A vocabulary is a byte-level `tokenizers` file (.json) or a SentencePiece model (.model). Returns
    `doc_id`, the counts `n_a`, `n_b` and `n_groups`, and the packed alignment. `ids` holds each group's
    A tokens followed by its B tokens, as little-endian 16-bit integers (32-bit if either vocabulary
    requires it). `sides` holds one bit per id, set for B. Use `explode_token_groups` to unpack them.

    A text has no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers.
    Long texts are aligned in full. Rows with a null `doc_id` are dropped, and duplicate ids keep the
    text that sorts first. Empty input gives empty output, and other columns are ignored.
    """
    aligner = documents.sparkSession.sparkContext.broadcast(
        TokenAligner(a_file, b_file)
    )

    def align_batch(batch: pa.RecordBatch) -> Columns:
        tokens, counts = aligner.value.align(batch["text"])
        is_b = (tokens & 1).astype(bool)
        offsets = lengths_to_offsets(counts)
        side_bytes = -(-counts // 8)
        n_b = reduce_rows(np.add, is_b, offsets)
        padded = np.insert(is_b, np.repeat(offsets[1:], 8 * side_bytes - counts), False)
        return {
            "doc_id": batch["doc_id"],
            "n_a": counts - n_b,
            "n_b": n_b,
            "n_groups": np.diff(np.searchsorted(run_starts(is_b), offsets)) // 2,
            "ids": to_binary_array((tokens >> 1).astype(aligner.value.id_type), counts),
            "sides": to_binary_array(np.packbits(padded), side_bytes),
        }

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, ids binary, sides binary"
    return spilled(
        map_texts(deduplicate_by_id(select_id_and_text(documents)), align_batch, schema)
    )


def _select_packed_columns(alignments: DataFrame) -> DataFrame:
    return alignments.select(
        "doc_id", (F.col("n_a") + F.col("n_b")).alias("tokens"), "ids", "sides"
    )


def _unpack_batches(batches: Batches) -> Iterator[tuple[pa.Array, _AlignedTokens]]:
    """Yield document ids and their unpacked tokens in small batches."""
    for batch in slice_batches_by_bytes(batches, _SLICE_BYTES, "ids"):
        counts = batch["tokens"].to_numpy()
        (data, _), (bits, bit_offsets) = from_binary_array(
            batch["ids"]
        ), from_binary_array(batch["sides"])
        padding = concat_ranges(
            8 * bit_offsets[:-1].astype(np.int64) + counts, -counts % 8
        )
        ids = data.view("<u2" if len(data) == 2 * counts.sum() else "<u4").astype(
            np.int64
        )
        yield batch["doc_id"], _AlignedTokens(
            ids,
            np.delete(np.unpackbits(bits), padding).view(bool),
            lengths_to_offsets(counts),
        )


def explode_token_groups(alignments: DataFrame) -> DataFrame:
    """Return one row per group: `doc_id`, the zero-based `group` index, and the ordered `a_ids` and `b_ids`."""

    def explode_partition(batches: Batches) -> Iterator[Columns]:
        for doc_ids, tokens in _unpack_batches(batches):
            starts, lengths = tokens.runs()
            group_counts = np.diff(np.searchsorted(starts, tokens.offsets)) // 2
            yield {
                "doc_id": doc_ids.take(lengths_to_row_indices(group_counts)),
                "group": concat_ranges(0, group_counts),
                "a_ids": to_list_array(tokens.ids[~tokens.is_b], lengths[0::2]),
                "b_ids": to_list_array(tokens.ids[tokens.is_b], lengths[1::2]),
            }

    return map_batches(
        _select_packed_columns(alignments),
        explode_partition,
        "doc_id bigint, group bigint, a_ids array<int>, b_ids array<int>",
    )


@cache
def _build_id_strings(bits: int) -> pa.Array:
    """Format every `bits`-bit id in decimal with each separator: `,` within a side, `|` before B, `;` before the next group."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(1 << bits)
            for separator in ",|;"
        ]
    )


def compute_group_digests(alignments: DataFrame) -> DataFrame:
    """Return `doc_id` and `groups_sha256`, the hash of the groups serialized like `1,2|3;4|5,6` (empty if there are no tokens)."""

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        for doc_ids, (ids, is_b, offsets) in _unpack_batches(batches):
            separators = (is_b != np.roll(is_b, -1)).view(np.uint8) << is_b.view(
                np.uint8
            )
            id_strings = _build_id_strings(
                max(int(ids.max(initial=0)).bit_length(), 16)
            )
            data, byte_offsets = from_binary_array(
                id_strings.take(3 * ids + separators)
            )
            spans = pairwise(byte_offsets[offsets].tolist())
            hashes = [
                sha256(data[start : end - 1]).hexdigest() if end > start else ""
                for start, end in spans
            ]
            yield {"doc_id": doc_ids, "groups_sha256": hashes}

    return map_batches(
        _select_packed_columns(alignments),
        hash_partition,
        "doc_id bigint, groups_sha256 string",
    )


def _collapse_repeated_tokens(
    tokens: _AlignedTokens,
) -> tuple[_AlignedTokens, np.ndarray]:
    """Deduplicate the ids on each long side of a group and return their occurrence counts as weights.

    In a run of one repeated character, the tokenizers may never share a token boundary. The number of links
    in that group is quadratic in its length, but they involve only a few distinct ids.
    """
    starts, lengths = tokens.runs()
    long_runs = np.flatnonzero(lengths > _SHORT_RUN_LENGTH)
    weights = np.ones(len(tokens.ids), np.int64)
    if not len(long_runs):
        return tokens, weights
    positions = concat_ranges(starts[long_runs], lengths[long_runs])
    keys = (
        lengths_to_row_indices(lengths[long_runs]) << _ID_BITS | tokens.ids[positions]
    )
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    weights[positions] = 0
    weights[positions[first_indices]] = counts
    retained = np.flatnonzero(weights)
    return (
        _AlignedTokens(
            tokens.ids[retained],
            tokens.is_b[retained],
            np.searchsorted(retained, tokens.offsets),
        ),
        weights[retained],
    )


def _iter_links(tokens: _AlignedTokens) -> Iterator[_TokenLinks]:
    """Yield all links for a batch of documents in chunks of bounded size."""
    tokens, weights = _collapse_repeated_tokens(tokens)
    starts, lengths = tokens.runs()
    a_positions = np.flatnonzero(~tokens.is_b)
    group_indices = lengths_to_row_indices(lengths[0::2])
    b_starts = starts[1::2][group_indices]
    b_counts = lengths[1::2][group_indices]
    for start, end in chunk_by_weight(b_counts, _LINKS_PER_BATCH):
        a_indices = np.repeat(a_positions[start:end], b_counts[start:end])
        b_indices = concat_ranges(b_starts[start:end], b_counts[start:end])
        pairs = tokens.ids[a_indices] << _ID_BITS | tokens.ids[b_indices]
        yield _TokenLinks(
            pairs,
            weights[a_indices] * weights[b_indices],
            np.searchsorted(a_indices, tokens.offsets),
        )


def _count_pairs(batches: Batches) -> Iterator[Columns]:
    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return pa.table({"pair": sums["pair"], "documents": sums["documents_sum"]})

    def to_columns(table: pa.Table) -> Columns:
        return {name: table[name].combine_chunks() for name in table.column_names}

    buffer: list[pa.Table] = []
    for _, tokens in _unpack_batches(batches):
        keys = np.zeros(0, np.int64)
        for links in _iter_links(tokens):
            keys = sorted_distinct(
                np.concatenate(
                    [
                        keys,
                        links.pairs << ROW_BITS
                        | lengths_to_row_indices(np.diff(links.offsets)),
                    ]
                )
            )
        pair_starts = run_starts(keys >> ROW_BITS)
        buffer.append(
            pa.table(
                {
                    "pair": keys[pair_starts] >> ROW_BITS,
                    "documents": np.diff(pair_starts, append=len(keys)),
                }
            )
        )
        if sum(map(len, buffer)) >= _PAIR_BUFFER_SIZE:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) >= _PAIR_BUFFER_SIZE:
                yield to_columns(buffer.pop())
    if buffer:
        yield to_columns(merge_counts(buffer))


def count_links(alignments: DataFrame) -> DataFrame:
    """Build the translation table: `a_id`, `b_id`, the number of `documents` linking them, and `is_best`.

    `is_best` marks the pairs with the highest count for their A id. Each task pre-aggregates its own documents,
    and an A id has at most one row per B id, so frequent tokens do not become hot keys.
    """
    partial_counts = map_batches(
        _select_packed_columns(alignments),
        _count_pairs,
        "pair bigint, documents bigint",
    )
    pair_counts = partial_counts.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    ids = F.shiftright("pair", _ID_BITS), F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    table = pair_counts.select(
        ids[0].cast("int").alias("a_id"), ids[1].cast("int").alias("b_id"), "documents"
    )
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return spilled(table.withColumn("is_best", F.col("documents") == max_documents))


def _is_rare_pair(table: DataFrame, limit: int) -> Column:
    """Return a predicate for pairs below a frequency cutoff, chosen so that at most `limit` pairs are above it."""
    bucket = F.floor(4 * F.log2("documents"))
    histogram = (
        table.groupBy(bucket.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    rare_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return bucket <= int(rare_buckets.max(initial=-1))


def score_links(
    alignments: DataFrame, table: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Return per `doc_id` its `n_links`, how many `table` marks as best (`n_best`), and the sum of their counts (`count_sum`).

    A link missing from the table has a count of 0. Up to `broadcast_pairs` of the most frequent pairs are
    broadcast; the remaining links are joined to the table, which gives the same result.
    """
    is_rare = _is_rare_pair(table, broadcast_pairs)
    frequent_pairs = (
        table.filter(~is_rare)
        .select(_pair_key(), 2 * F.col("documents") + F.col("is_best").cast("int"))
        .toArrow()
    )
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )

    def score_partition(batches: Batches) -> Iterator[Columns]:
        # A missing pair gets index -1, which selects the appended 0.
        pair_index = pd.Index(broadcast_lookup.value[0])
        values = np.append(broadcast_lookup.value[1], 0)
        for doc_ids, tokens in _unpack_batches(batches):
            totals = np.zeros((3, len(doc_ids)), np.int64)
            for pairs, weights, offsets in _iter_links(tokens):
                pair_values = values[pair_index.get_indexer(pairs)]
                totals += [
                    reduce_rows(np.add, weights * factor, offsets)
                    for factor in (1, pair_values & 1, pair_values >> 1)
                ]
                if len(unmatched := np.flatnonzero(pair_values == 0)):
                    doc_indices = np.searchsorted(offsets, unmatched, "right") - 1
                    keys, inverse = np.unique(
                        pairs[unmatched] << ROW_BITS | doc_indices, return_inverse=True
                    )
                    sums = np.zeros((3, len(keys)), np.int64)
                    np.add.at(sums[0], inverse, weights[unmatched])
                    yield to_columns(
                        doc_ids.take(keys & (1 << ROW_BITS) - 1), keys >> ROW_BITS, sums
                    )
            yield to_columns(doc_ids, pa.nulls(len(doc_ids), pa.int64()), totals)

    def to_columns(
        doc_ids: pa.Array, pairs: pa.Array | np.ndarray, sums: np.ndarray
    ) -> Columns:
        return {
            "doc_id": doc_ids,
            "pair": pairs,
            "n_links": sums[0],
            "n_best": sums[1],
            "count_sum": sums[2],
        }

    schema = (
        "doc_id bigint, pair bigint, n_links bigint, n_best bigint, count_sum bigint"
    )
    scored = spilled(
        map_batches(_select_packed_columns(alignments), score_partition, schema)
    )
    rare_scores = scored.join(
        table.filter(is_rare).select(_pair_key(), "documents", "is_best"), "pair"
    ).select(
        "doc_id",
        F.lit(0),
        F.col("n_links") * F.col("is_best").cast("int"),
        F.col("n_links") * F.col("documents"),
    )
    partial_scores = (
        scored.filter(F.col("pair").isNull()).drop("pair").union(rare_scores)
    )
    return partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in partial_scores.columns[1:])
    )
