"""Select the word n-grams (seeds) used to search a corpus for benchmark items.

Joining on a common phrase would match most documents with most items, but a leak can be just as
frequent when a page is mirrored thousands of times. Context diversity separates the two: a common
phrase appears in many different contexts, while copies share the same one. An n-gram is therefore
rare if it has few distinct contexts in the corpus, regardless of how many documents or items contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import GOLDEN_RATIO, mix64, concat_ranges, run_starts
from fleetvitals.llm.common.bloom import MAX_WORDS, might_contain
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    MaterializeFn,
    map_batches,
    slice_batches_by_bytes,
)
from fleetvitals.llm.common.words import Words, split_normalized_words
from fleetvitals.operators.common.joins import lookup_join

# In a span of common n-grams, an n-gram is a seed if its count is at most this multiple of the span's minimum.
_RARITY_TOLERANCE = 4
# Alignment score penalty per edited word, where a matching word scores 1.
_EDIT_COST = 0.5
_COUNT_BUFFER_SIZE = 1 << 20


@dataclass(frozen=True)
class SeedConfig:
    """Settings for selecting the seeds that join texts to benchmark items.

    At each word of an item, the seed is the shortest n-gram among `lengths` (ascending) that has at most
    `max_contexts` distinct contexts in the corpus, a context being `context_words` words on each side. If
    a span's common n-grams alone would qualify as a leak, the rarest of them also become seeds.
    Verbatim leaks are therefore never missed, and edited ones only if no seed survives the edits.

    The last two settings only affect performance. The join on a seed shared by more than `max_items` distinct
    items is spread over several tasks, and `filter_words` caps the size of the broadcast Bloom filters.
    """

    lengths: tuple[int, ...] = (3, 4, 6)
    max_contexts: int = 32
    context_words: int = 8
    max_items: int = 50
    filter_words: int = MAX_WORDS


def extract_ngrams(
    words: Words, lengths: tuple[int, ...], bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the start word index, length and hash of every n-gram, ordered by start and then length.

    If `bloom_filter` is given, only n-grams that pass it are returned. It must also contain their shorter prefixes.
    """
    starts = np.arange(len(words.hashes))
    text_ends = np.repeat(words.offsets[1:], words.counts)
    rolling_hashes, results = words.hashes, []
    for length in range(1, max(lengths) + 1):
        if length > 1:
            rolling_hashes = rolling_hashes * GOLDEN_RATIO + words.hashes.take(
                starts + length - 1, mode="clip"
            )
        if length in lengths:
            ngrams = mix64(rolling_hashes)
            valid = np.flatnonzero(
                (starts + length <= text_ends)
                & (bloom_filter is None or might_contain(bloom_filter, ngrams))
            )
            starts = starts[valid]
            text_ends = text_ends[valid]
            rolling_hashes = rolling_hashes[valid]
            results.append((starts, np.full(len(valid), length), ngrams[valid]))
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(column[order] for column in columns)


def _hash_contexts(
    words: Words, starts: np.ndarray, lengths: np.ndarray, context_words: int
) -> np.ndarray:
    """Hash the words of each n-gram together with up to `context_words` words on each side."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
    text_indices = words.owners[starts]
    context_starts = np.maximum(starts - context_words, words.offsets[text_indices])
    return (
        prefix_sums[
            np.minimum(
                starts + lengths + context_words, words.offsets[text_indices + 1]
            )
        ]
        - prefix_sums[context_starts]
    )


def _count_corpus_ngrams(
    texts: DataFrame, bloom_filter: Broadcast, config: SeedConfig
) -> DataFrame:
    """Return each item `gram` found in `texts`, with its `occurrences` and whether it is `rare`."""

    def flush_buffer(buffer: list[np.ndarray]) -> Columns:
        ngrams, contexts = np.concatenate(buffer, axis=1).view(np.int64)
        buffer.clear()
        order = np.lexsort((contexts, ngrams))
        ngrams, contexts = ngrams[order], contexts[order]
        distinct = np.union1d(run_starts(ngrams), run_starts(contexts))
        # max_contexts + 1 contexts prove that an n-gram is common, so any further ones are counted under the last one emitted.
        context_rank = concat_ranges(
            0, np.diff(run_starts(ngrams[distinct]), append=len(distinct))
        )
        emitted = distinct[context_rank <= config.max_contexts]
        return {
            "gram": ngrams[emitted],
            "context": contexts[emitted],
            "occurrences": np.diff(emitted, append=len(ngrams)),
        }

    def extract_ngram_contexts(batch: pa.RecordBatch) -> np.ndarray:
        words = split_normalized_words(batch["text"])
        starts, lengths, ngrams = extract_ngrams(
            words, config.lengths, bloom_filter.value
        )
        return np.stack(
            [ngrams, _hash_contexts(words, starts, lengths, config.context_words)]
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in slice_batches_by_bytes(batches):
            buffer.append(extract_ngram_contexts(batch))
            if sum(part.shape[1] for part in buffer) >= _COUNT_BUFFER_SIZE:
                yield flush_buffer(buffer)
        if buffer:
            yield flush_buffer(buffer)

    total_occurrences = F.sum("occurrences").alias("occurrences")
    partial_counts = map_batches(
        texts.select("text"),
        count_partition,
        "gram bigint, context bigint, occurrences bigint",
    )
    context_counts = partial_counts.groupBy("gram", "context").agg(total_occurrences)
    return context_counts.groupBy("gram").agg(
        total_occurrences, (F.count("*") <= config.max_contexts).alias("rare")
    )


def _select_fallback_seeds(common_ngrams: DataFrame, max_span_words: int) -> DataFrame:
    """Select the least frequent of the shortest common n-grams in each span where they alone could qualify as a leak.

    This covers items with many copies that are each edited differently, such as a task whose numbers vary.
    """
    item_window = Window.partitionBy("item_key").orderBy("place")
    position = F.col("place")
    length = F.col("length")
    step = F.coalesce(position - F.lag(position).over(item_window), F.lit(0))
    with_gain = common_ngrams.withColumn(
        "gain", F.least(step, length) - _EDIT_COST * F.greatest(step - length, F.lit(0))
    )
    lookahead = F.collect_list(F.struct("place", "gram", "occurrences", "worth"))
    chains = with_gain.withColumn("worth", F.sum("gain").over(item_window))
    chains = chains.withColumn(
        "grams", lookahead.over(item_window.rowsBetween(0, 2 * max_span_words))
    )
    meets_threshold = F.transform(
        "grams.worth", lambda score: length + score - F.col("worth") >= F.col("stretch")
    )
    spans = chains.withColumn(
        "grams",
        F.slice("grams", 1, F.array_position(meets_threshold, True).cast("int")),
    )
    max_occurrences = _RARITY_TOLERANCE * F.array_min("grams.occurrences")
    rarest = F.inline(
        F.filter("grams", lambda ngram: ngram["occurrences"] <= max_occurrences)
    )
    return spans.select("item_key", "item_words", rarest).drop("occurrences", "worth")


def choose_seeds(
    texts: DataFrame,
    items: DataFrame,
    bloom_filter: Broadcast,
    config: SeedConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the seeds found in `texts`: `gram`, `item_key`, `item_words`, `first` and `last` position, and a `hot` key flag.

    `items` has `item_key`, `item_words`, the `places`, `lengths` and `grams` of its n-grams, and `stretch`,
    the minimum number of words that counts as a leak. `bloom_filter` contains all item n-grams.
    """
    counts = materialize(_count_corpus_ngrams(texts, bloom_filter, config))
    exploded = F.inline(F.arrays_zip("places", "lengths", "grams")).alias(
        "place", "length", "gram"
    )
    ngrams = materialize(
        items.select("item_key", "item_words", "stretch", exploded).join(counts, "gram")
    )
    rare_seeds = (
        ngrams.filter("rare")
        .groupBy("item_key", "item_words", "place")
        .agg(F.min_by("gram", "length").alias("gram"))
    )
    common_ngrams = ngrams.filter(
        ~F.col("rare") & (F.col("length") == min(config.lengths))
    )
    fallback_seeds = _select_fallback_seeds(
        common_ngrams, items.agg(F.max("stretch")).first()[0] or 0
    )
    seeds = materialize(
        rare_seeds.unionByName(fallback_seeds)
        .groupBy("item_key", "item_words", "gram")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    hot_keys = (
        seeds.groupBy("gram")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") > config.max_items)
    )
    joined = lookup_join(seeds, hot_keys, ["gram"], ["item_key"], "left")
    return materialize(
        joined.withColumn("hot", F.col("shared").isNotNull()).drop("shared")
    )
