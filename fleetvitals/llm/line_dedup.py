"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Each line is treated as a set of words, sorted by ascending corpus frequency. Two similar lines must
share a word in their prefixes, so only the prefixes are shuffled (prefix filtering). Pairs that
share a prefix word then go through length, positional and bitmap filters, none of which produce
false negatives. The full text is fetched for the few remaining candidates to verify their Jaccard
similarity.

A hot key, meaning a word that occurs in very many prefixes, usually indicates a large cluster of
near-duplicates. The first pass salts such keys and compares lines only within each small group,
which finds an earlier match for nearly all of them. A second pass compares the unmatched lines with
all lines for that key, so the result is exact without an all-pairs comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    to_list_array,
    chunk_by_weight,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_starts,
    sorted_distinct,
)
from fleetvitals.llm.common.corpus import (
    deduplicate_by_id,
    split_by_bloom_filter,
    select_id_and_text,
)
from fleetvitals.llm.common.tasks import (
    ROW_BITS,
    Batches,
    Columns,
    MaterializeFn,
    map_batches,
    narrow_batches,
    slice_batches_by_bytes,
    rebatch_by_group,
    workspace,
)
from fleetvitals.llm.common.tiles import (
    TOLERANCE,
    block_fill_fraction,
    build_comparison_mask,
    partition_by_tile,
    jaccard_threshold_mask,
    find_oversized_groups,
    tiled,
    union_pairs,
)
from fleetvitals.llm.common.words import (
    NUM_COUNTERS,
    count_words,
    hash_to_counter_index,
    lower_words,
)
from fleetvitals.operators.common.groups import top_n_per_group
from fleetvitals.scratch import spilled

# Size of a verification block, in lines and in words. The filtering stage uses larger blocks.
BLOCK_LINES = 1024
BLOCK_WORDS = 1 << 19
_FILTER_BLOCKS = 4
_PARTS_PER_BLOCK = 16

# A token is a word's frequency level followed by bits of its hash, so tokens sort from rare to common.
_LEVEL_BITS = 7
_LEVEL_PARTS = 64
_TOKEN_BITS = 64 - ROW_BITS
_HASH_BITS = _TOKEN_BITS - _LEVEL_BITS
_LINE_KEY = ["doc_id", "line_no"]
_BITMAP_COLUMNS = ["bitmap_0", "bitmap_1"]


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to log-scale frequency levels, with two levels per doubling."""
    return (2 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _compute_frequency_levels(texts: DataFrame, counters: int) -> np.ndarray:
    """Return each word counter's frequency level, converting in chunks to avoid a full copy on the driver."""
    chunks = np.array_split(count_words(texts, lower_words, counters), _LEVEL_PARTS)
    return np.concatenate([_quantize_counts(chunk) for chunk in chunks])


def _split_lines(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Explode texts into `doc_id`, `line_no` and `text` rows. Arrow splits raw bytes, which Spark would decode first."""
    lines = pc.split_pattern(texts["text"], "\n")
    counts = lines.value_lengths().fill_null(0).to_numpy()
    columns = [
        texts["doc_id"].take(lengths_to_row_indices(counts)),
        pa.array(concat_ranges(0, counts), pa.int32()),
        lines.flatten(),
    ]
    return pa.record_batch(columns, names=[*_LINE_KEY, "text"])


def _build_line_profiles(
    texts: DataFrame, threshold: float, counters: int
) -> DataFrame:
    """Compute each line's `size`, token `prefix`, parity bitmaps and word-order-independent `fingerprint`."""
    levels_bc = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(texts, counters)
    )

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        words = lower_words(batch["text"])
        ranks = (
            words.owners << _LEVEL_BITS
            | levels_bc.value[hash_to_counter_index(words.hashes, counters)]
        )
        keys = sorted_distinct(
            ranks.view(np.uint64) << _HASH_BITS | words.hashes >> 64 - _HASH_BITS
        )
        offsets = np.searchsorted(
            (keys >> _TOKEN_BITS).view(np.int64), np.arange(len(batch) + 1)
        )
        tokens = keys & (1 << _TOKEN_BITS) - 1
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes, sizes - np.ceil(threshold * sizes - TOLERANCE).astype(np.int64) + 1
        )
        bits = np.uint64(1) << (tokens & 63)
        high_bitmap = reduce_rows(np.bitwise_xor, bits * (tokens >> 6 & 1), offsets)
        return {
            "doc_id": batch["doc_id"],
            "line_no": batch["line_no"],
            "fingerprint": reduce_rows(np.add, words.hashes, words.offsets).view(
                np.int64
            ),
            "size": sizes,
            "bitmap_0": (reduce_rows(np.bitwise_xor, bits, offsets) ^ high_bitmap).view(
                np.int64
            ),
            "bitmap_1": high_bitmap.view(np.int64),
            "prefix": to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)], prefix_lengths
            ),
        }

    schema = "doc_id long, line_no int, fingerprint long, size int, bitmap_0 long, bitmap_1 long, prefix array<long>"
    return map_batches(
        texts,
        lambda batches: map(
            profile_batch, slice_batches_by_bytes(map(_split_lines, batches))
        ),
        schema,
    )


def _drop_exact_duplicates(profiles_df: DataFrame) -> DataFrame:
    """Deduplicate lines with identical words, keeping the first occurrence. Blank lines are always kept."""
    keyed_df = profiles_df.withColumn(
        "blank", F.when(F.col("size") == 0, F.struct(*_LINE_KEY))
    )
    deduped_df = top_n_per_group(
        keyed_df, ["fingerprint", *_BITMAP_COLUMNS, "blank"], _LINE_KEY, 1, "rank"
    )
    return deduped_df.drop("fingerprint", "blank", "rank")


def _generate_candidate_pairs(
    entries: dict[str, np.ndarray], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs that pass the length, positional and bitmap filters.

    `entries` must be sorted by `key` (tile, then size). The overlap of two lines is bounded by the
    number of tokens remaining in each from their first shared token. Pairs whose later line is
    `settled` (already known to be a duplicate) are skipped.
    """
    keys = entries["key"]
    sizes = entries["size"].astype(np.int64)
    sides = entries["side"]
    doc_ids, line_nos = (entries[name] for name in _LINE_KEY)
    remaining = sizes - entries["position"]
    min_overlap_ratio = threshold / (1 + threshold)
    # The shorter line's size and token position give an upper bound on the size of its candidates.
    max_size_diff = (
        np.floor(remaining / min_overlap_ratio + TOLERANCE).astype(np.int64) - 2 * sizes
    )
    probe_indices = np.flatnonzero(max_size_diff >= 0)
    candidate_counts = (
        np.searchsorted(
            keys, keys[probe_indices] + max_size_diff[probe_indices], "right"
        )
        - probe_indices
        - 1
    )
    low_bitmap, high_bitmap = (
        entries[name].view(np.uint64) for name in _BITMAP_COLUMNS
    )
    for start, end in chunk_by_weight(candidate_counts, 1 << 16):
        left = np.repeat(probe_indices[start:end], candidate_counts[start:end])
        right = concat_ranges(probe_indices[start:end] + 1, candidate_counts[start:end])
        total_size = sizes[left] + sizes[right]
        # Each word unique to one line toggles one bit, so the Hamming distance is a lower bound on the symmetric difference.
        hamming_distance = np.bitwise_count(
            low_bitmap[left] ^ low_bitmap[right]
        ) + np.bitwise_count(high_bitmap[left] ^ high_bitmap[right])
        bitmap_matches = np.flatnonzero(
            hamming_distance <= (1 - 2 * min_overlap_ratio) * total_size + TOLERANCE
        )
        left = left[bitmap_matches]
        right = right[bitmap_matches]
        is_candidate = (
            remaining[right]
            >= min_overlap_ratio * total_size[bitmap_matches] - TOLERANCE
        ) & (sides[left] == -sides[right])
        left_is_earlier = (doc_ids[left] < doc_ids[right]) | (
            doc_ids[left] == doc_ids[right]
        ) & (line_nos[left] < line_nos[right])
        needs_verification = (
            is_candidate & ~entries["settled"][np.where(left_is_earlier, right, left)]
        )
        yield left[needs_verification], right[needs_verification]


def _find_candidate_groups(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """Assign `group` ids so that any two lines that pass the filters within a tile share a group."""

    def assign_groups(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", 1 << 13):
            tile_indices = lengths_to_row_indices(
                np.diff(run_starts(batch["tile"].to_numpy()), append=len(batch))
            )
            keys = tile_indices << 40 | batch["size"].to_numpy()
            order = np.argsort(keys)
            entries = {
                name: np.asarray(batch[name])[order] for name in batch.column_names
            } | {"key": keys[order]}
            roots = np.arange(len(batch))
            for left, right in _generate_candidate_pairs(entries, threshold):
                union_pairs(roots, left, right)
            paired = np.flatnonzero(np.bincount(roots)[roots] > 1)
            # Use the minimum member hash as the group id, so the same lines get the same id under every shared token.
            group_ids = np.full(len(batch), np.iinfo(np.int64).max)
            line_hashes = (
                mix64(entries["doc_id"][paired]).view(np.int64)
                + entries["line_no"][paired]
            )
            np.minimum.at(group_ids, roots[paired], line_hashes)
            yield {"group": group_ids[roots[paired]]} | {
                name: values[paired] for name, values in entries.items()
            }

    return map_batches(
        tiles_df,
        assign_groups,
        "doc_id long, line_no int, size int, settled boolean, group long",
    ).distinct()


def _find_tile_duplicates(
    tiles_df: DataFrame,
    texts: DataFrame,
    threshold: float,
    block_lines: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the lines that are similar to an earlier line sharing a prefix token in the same tile."""

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", 64):
            words = lower_words(batch["text"])
            is_similar = build_comparison_mask(batch) & jaccard_threshold_mask(
                words.hashes, words.counts, threshold
            )
            has_earlier_match = np.tril(is_similar).any(axis=1)
            yield {
                name: batch[name].to_numpy()[has_earlier_match] for name in _LINE_KEY
            }

    with narrow_batches(tiles_df.sparkSession):
        candidates_df = materialize(_find_candidate_groups(tiles_df, threshold))
    fill_fraction = block_fill_fraction("size", block_lines, BLOCK_WORDS)
    assignments_df = tiled(
        candidates_df,
        materialize(find_oversized_groups(candidates_df, "group", fill_fraction)),
        "group",
        _LINE_KEY,
    )
    doc_assignments_df = assignments_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "tile", "side")).alias("seats")
    )
    candidate_texts_df, _ = split_by_bloom_filter(texts, candidates_df)
    candidate_lines_df = (
        candidate_texts_df.join(doc_assignments_df, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("lines"), "seats")
        .select("doc_id", "lines", F.inline("seats"))
        .select(*_LINE_KEY, "tile", "side", F.get("lines", "line_no").alias("text"))
    )
    return map_batches(
        partition_by_tile(candidate_lines_df, *_LINE_KEY),
        verify_candidates,
        "doc_id long, line_no int",
    ).distinct()


def _find_near_duplicate_lines(
    lines_df: DataFrame,
    texts: DataFrame,
    threshold: float,
    block_lines: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return every line that is similar to an earlier one. A line may appear twice in the result."""
    postings_df = lines_df.select(
        *_LINE_KEY,
        "size",
        *_BITMAP_COLUMNS,
        F.posexplode("prefix").alias("position", "token"),
    )
    block_size = block_lines * _FILTER_BLOCKS
    default_columns = {"settled": F.lit(False), "side": F.lit(0)}
    # A word whose corpus frequency is below the block size cannot fill a block, so it need not be recounted.
    frequent_df = postings_df.filter(
        F.col("token") >= int(_quantize_counts(block_size)) << _HASH_BITS
    )
    hot_keys_df = materialize(
        find_oversized_groups(
            frequent_df.withColumns(default_columns), "token", F.lit(1 / block_size)
        )
    )
    salt = F.pmod(F.xxhash64("token", *_LINE_KEY), _PARTS_PER_BLOCK * F.col("blocks"))
    salted_df = (
        postings_df.join(hot_keys_df, "token", "left")
        .withColumn("tile", F.xxhash64("token", salt))
        .drop(*hot_keys_df.columns)
    )
    matched_df = materialize(
        _find_tile_duplicates(
            partition_by_tile(salted_df).withColumns(default_columns),
            texts,
            threshold,
            block_lines,
            materialize,
        )
    )
    if hot_keys_df.isEmpty():
        return matched_df
    hot_postings_df = frequent_df.join(hot_keys_df, "token", "left_semi")
    flagged_df = materialize(
        hot_postings_df.join(
            matched_df.withColumn("settled", F.lit(True)), _LINE_KEY, "left"
        ).fillna({"settled": False})
    )
    tiles_df = tiled(
        flagged_df,
        materialize(find_oversized_groups(flagged_df, "token", F.lit(1 / block_size))),
        "token",
        _LINE_KEY,
    )
    return matched_df.union(
        _find_tile_duplicates(
            partition_by_tile(tiles_df), texts, threshold, block_lines, materialize
        )
    )


def _get_retained_lines(
    texts: DataFrame, threshold: float, counters: int, block_lines: int
) -> DataFrame:
    """Return `doc_id` and the sorted line numbers `kept`, omitting documents whose lines are all exact duplicates."""
    with workspace(texts.sparkSession) as materialize:
        lines_df = materialize(
            _drop_exact_duplicates(_build_line_profiles(texts, threshold, counters))
        )
        matched_df = _find_near_duplicate_lines(
            lines_df, texts, threshold, block_lines, materialize
        )
        combined_df = lines_df.select(*_LINE_KEY).unionByName(
            matched_df.toDF("doc_id", "matched"), allowMissingColumns=True
        )
        retained_line_nos = F.sort_array(
            F.array_except(F.collect_list("line_no"), F.collect_set("matched"))
        )
        return spilled(
            combined_df.groupBy("doc_id").agg(retained_line_nos.alias("kept"))
        )


def deduplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    counters: int = NUM_COUNTERS,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove from each `text` every line with a Jaccard similarity of at least `threshold` to an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then line number. Each line is compared with
    all earlier lines, including removed ones. Words are split on whitespace and compared in lowercase.
    `counters` and `block_lines` affect performance only, never the result.

    Returns the documents with the updated `text`, plus `n_lines` and `n_removed`. Existing columns with
    those two names are replaced, and all others are passed through. Blank lines are kept, a null text
    stays null and has zero lines, and a text with all lines removed becomes empty. Rows with a null
    `doc_id` are dropped, and duplicate ids are resolved by keeping the text that sorts first. Long
    texts and lines are never truncated. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    documents = deduplicate_by_id(documents.drop("n_lines", "n_removed"))
    retained_df = _get_retained_lines(
        select_id_and_text(documents), threshold, counters, block_lines
    )
    joined_df = documents.select("doc_id", F.struct("*").alias("row")).join(
        retained_df, "doc_id", "left"
    )
    retained_line_nos = F.coalesce("kept", F.array())
    original_text = F.col("row.text")
    n_newlines = F.octet_length(original_text) - F.octet_length(
        F.replace(original_text, F.lit("\n"))
    )
    n_lines = F.coalesce(n_newlines + 1, F.lit(0)).cast("bigint")

    def join_retained_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    # Bind the split result to a lambda argument so it is evaluated once; Spark could otherwise inline it and split per line.
    deduped_text = F.transform(
        F.array(F.split(original_text, "\n")), join_retained_lines
    )[0]
    text = F.when(F.size(retained_line_nos) < n_lines, deduped_text).otherwise(
        original_text
    )
    return joined_df.select(
        *(
            text.alias(name) if name == "text" else F.col("row")[name].alias(name)
            for name in documents.columns
        ),
        n_lines.alias("n_lines"),
        (n_lines - F.size(retained_line_nos)).alias("n_removed"),
    )
