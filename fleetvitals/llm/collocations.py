"""Collocation mining: find phrases whose parts occur together far more often than separately.

N-gram counts are sorted as in disk-based language model estimation (Heafield et al., 2013). In
prefix order, a phrase comes after its prefixes and before its right extensions. In suffix order
(words reversed), the same holds for its suffixes and left extensions. All n-gram lengths are scanned
in a single pass with one cursor per length, so no in-memory count table is needed. The sorted data
is range-partitioned evenly, at arbitrary boundaries, and each range is scanned by a separate task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import to_list_array
from fleetvitals.llm.common.bloom import MAX_WORDS
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    MaterializeFn,
    map_batches,
    workspace,
)
from fleetvitals.llm.phrase_counts import count_phrases
from fleetvitals.operators.common.groups import MAX_ROWS_PER_TASK, top_n_per_group
from fleetvitals.scratch import spilled

MIN_COUNT = 30
MAX_PHRASE_WORDS = 4
SUBSUMPTION_PERCENT = 80
# Scores are the Dice coefficient of a phrase's two parts, in parts per million.
SCORE_SCALE = 1_000_000
ROWS_PER_RANGE = 1 << 17


def _sort_key(words: Column) -> Column:
    """Join words with a trailing space, so a phrase's key is a prefix of its extensions' keys only."""
    return F.array_join(F.array_append(words, ""), " ")


def _build_sorted_ranges(
    phrases: DataFrame, words: Column, num_ranges: int, materialize: MaterializeFn
) -> DataFrame:
    """Sort phrases by language and `words` into ranges that can be scanned independently.

    Each range starts with copies of the few rows needed to initialize its cursors: the prefixes of
    its first phrase. These boundary rows are flagged in the `seam` column.
    """
    keyed = phrases.withColumn("key", _sort_key(words))
    # Range boundaries are sampled, so materialize them before they are read more than once.
    partitioned = materialize(
        keyed.repartitionByRange(num_ranges, "lang", "key").withColumn(
            "range", F.spark_partition_id()
        )
    )
    first_rows = partitioned.groupBy("range").agg(
        F.min(F.struct("lang", "key", "words")).alias("first")
    )
    prefix_lengths = F.sequence(F.lit(0), F.col("first.words") - 1)
    prefixes = F.transform(
        prefix_lengths,
        lambda length: _sort_key(F.slice(F.split("first.key", " "), 1, length)),
    )
    prefix_keys = first_rows.filter("first.words > 0").select(
        "range", "first.lang", F.explode(prefixes).alias("key")
    )
    boundary_rows = (
        partitioned.drop("range")
        .join(prefix_keys, ["lang", "key"])
        .withColumn("seam", F.lit(True))
    )
    combined = partitioned.withColumn("seam", F.lit(False)).unionByName(boundary_rows)
    return (
        combined.repartition(num_ranges, "range")
        .sortWithinPartitions("range", "lang", "key")
        .drop("key")
    )


def _scan_sorted_phrases(batches: Batches) -> Iterator[Columns]:
    """Add each row's prefix counts as `parts`, shortest first, and update its maximum `extension` count.

    The cursor for each phrase length points to the latest row of that length. Rows still under a
    cursor at the end of a batch may have more extensions, so they are carried over to the next batch.
    """

    def to_output_columns(
        rows: pa.RecordBatch, prefix_counts: pa.Array, mask: np.ndarray
    ) -> Columns:
        rows = rows.append_column("parts", prefix_counts).filter(mask)
        return dict(zip(rows.schema.names, rows.columns, strict=True))

    def replace_column(
        rows: pa.RecordBatch, name: str, values: np.ndarray
    ) -> pa.RecordBatch:
        return rows.set_column(
            rows.schema.get_field_index(name), rows.schema.field(name), pa.array(values)
        )

    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        lengths = rows["words"].to_numpy()
        counts = rows["count"].to_numpy()
        row_indices = np.arange(len(rows))
        prefix_lengths = np.arange(lengths.max() + 1)
        cursors = np.maximum.accumulate(
            np.where(lengths[:, None] == prefix_lengths, row_indices[:, None], 0)
        )
        prefix_counts = to_list_array(
            counts[cursors[prefix_lengths < lengths[:, None]]], lengths
        )

        extension = rows["extension"].to_numpy().copy()
        non_empty = np.flatnonzero(lengths)
        np.maximum.at(
            extension, cursors[non_empty, lengths[non_empty] - 1], counts[non_empty]
        )
        # Rows still under a cursor at the end of a range may have extensions in the next range.
        is_boundary = np.array(rows["seam"])
        range_ends = np.flatnonzero(np.diff(rows["range"].to_numpy()))
        is_boundary[
            cursors[range_ends][prefix_lengths <= lengths[range_ends, None]]
        ] = True
        rows = replace_column(
            replace_column(rows, "extension", extension), "seam", is_boundary
        )

        is_pending = np.isin(row_indices, cursors[-1, : lengths[-1] + 1])
        yield to_output_columns(rows, prefix_counts, ~is_pending)
        carryover = [rows.filter(is_pending)]
    yield to_output_columns(
        replace_column(rows, "seam", is_pending), prefix_counts, is_pending
    )


def _add_prefix_counts(
    phrases: DataFrame,
    words: Column,
    output_col: str,
    num_ranges: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Scan phrases in `words` order, adding their prefix counts as `output_col` and updating `extension`."""
    sorted_phrases = _build_sorted_ranges(phrases, words, num_ranges, materialize)
    scanned = materialize(
        map_batches(
            sorted_phrases,
            _scan_sorted_phrases,
            f"{sorted_phrases.schema.toNullable().toDDL()}, parts array<bigint>",
        )
    )
    group_cols = [
        *(column for column in phrases.columns if column != "extension"),
        "parts",
    ]
    merged_boundaries = (
        scanned.filter("seam")
        .groupBy(*group_cols)
        .agg(F.max("extension").alias("extension"))
    )
    return merged_boundaries.union(
        scanned.filter(~F.col("seam")).select(*merged_boundaries.columns)
    ).withColumnRenamed("parts", output_col)


def add_context_counts(
    counts: DataFrame, range_rows: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add prefix, suffix and extension counts to each row of the `count_phrases` output.

    `left[k]` is the count of the phrase's first k words and `right[k]` the count of its last k, so both
    start with the total word count. `extension` is the highest count of any input phrase that adds one
    word at either end, or 0. Each task scans about `range_rows` phrases, regardless of word frequency skew.
    """
    num_ranges = max(-(-counts.count() // range_rows), 1)
    words = F.array_remove(F.split("phrase", " "), "")
    with workspace(counts.sparkSession) as materialize:
        phrases = counts.select(
            "lang",
            "phrase",
            "words",
            "count",
            F.lit(0).cast("bigint").alias("extension"),
        )
        phrases = _add_prefix_counts(
            phrases, F.reverse(words), "right", num_ranges, materialize
        )
        return spilled(
            _add_prefix_counts(phrases, words, "left", num_ranges, materialize)
        )


def score_phrases(
    context_counts: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score multi-word phrases by their lowest-scoring split, and drop those subsumed by a longer phrase.

    Returns `lang`, `phrase`, its count `a`, the counts `l` and `r` of its parts at that split, the
    language's total word count `n`, the `score` rounded down, and `cut`, the number of words before
    the split. Ties go to the earliest split. A phrase is dropped if a single one-word extension accounts
    for at least `subsumption_percent` of its occurrences; longer extensions cannot account for more.
    Arithmetic is exact for all 64-bit counts.
    """

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(20, 0)")

    def score_split(position: Column) -> Column:
        left = F.get("left", position)
        right = F.get("right", F.col("words") - position)
        score = F.call_function(
            "div",
            to_decimal(F.col("count")) * (2 * SCORE_SCALE),
            to_decimal(left) + to_decimal(right),
        )
        return F.struct(
            score.alias("score"),
            position.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    not_subsumed = (
        to_decimal(F.col("extension")) * 100
        < to_decimal(F.col("count")) * subsumption_percent
    )
    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("words") - 1), score_split)
    )
    scored = context_counts.filter((F.col("words") > 1) & not_subsumed).withColumn(
        "weakest", weakest_split
    )
    count_cols = (
        F.col("count").alias("a"),
        "weakest.l",
        "weakest.r",
        F.get("left", 0).alias("n"),
    )
    return scored.select("lang", "phrase", *count_cols, "weakest.score", "weakest.cut")


def mine_collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    range_rows: int = ROWS_PER_RANGE,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Find phrases of 2 to `max_words` words with at least `min_count` occurrences per `lang`, scored by `score_phrases`.

    Texts are never truncated, duplicate rows are counted each time, and ids are not used. A null `text`
    is treated as empty and a null language as `und`. Empty input gives empty output, and other columns
    are ignored. `range_rows` and `filter_words` affect performance only, never the result.
    """
    counts = count_phrases(documents, min_count, max_words, filter_words)
    return score_phrases(add_context_counts(counts, range_rows), subsumption_percent)


def top_k_per_language(
    collocations: DataFrame, limit: int, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the top `limit` collocations per language with a 1-based `rank`, by score, count, then phrase bytes.

    To handle skew, rounds of salted top-k prune each language until its remaining rows fit in one task.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    candidates = spilled(collocations)
    rows_per_bucket = max(task_rows, 4 * limit)
    num_buckets = -(-candidates.count() // rows_per_bucket)
    while num_buckets > 1:
        salted = candidates.withColumn(
            "heat", F.pmod(F.xxhash64("phrase", F.lit(num_buckets)), F.lit(num_buckets))
        )
        candidates = top_n_per_group(salted, ["lang", "heat"], order, limit, "rank")
        num_buckets = -(-num_buckets * limit // rows_per_bucket)
    ranked = top_n_per_group(candidates, ["lang"], order, limit, "rank")
    other_cols = (name for name in collocations.columns if name != "lang")
    return ranked.select("lang", F.col("rank").cast("bigint"), *other_cols)
