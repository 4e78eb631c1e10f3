"""Detect exact and edited copies of benchmark items in training text using seed-and-extend alignment.

The first scan finds the item n-grams that are rare in the corpus (the seeds). The second extracts the
passages around them. Passages are joined to items on the seeds, and each pair is scored with word-level
Smith-Waterman alignment. Items and passages are deduplicated, so each distinct pair is aligned once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    to_list_array,
    chunk_by_weight,
    from_list_array,
    pad_rows,
    concat_ranges,
)
from fleetvitals.llm.common.bloom import build_bloom_filter, might_contain
from fleetvitals.llm.common.corpus import (
    deduplicate_by_id,
    select_id_and_text,
    semi_join_ids,
)
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    MaterializeFn,
    map_batches,
    map_texts,
    workspace,
)
from fleetvitals.llm.common.words import split_normalized_words
from fleetvitals.llm.rare_seeds import SeedConfig, choose_seeds, extract_ngrams
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.scratch import spilled

# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1
# One match offsets two gap penalties, so an alignment spans at most this many text words per item word.
_MAX_SPAN_FACTOR = 1 - MATCH // GAP
# Long items are first aligned only this many words beyond their seeds, so spurious seed hits are cheap.
# The full item is aligned only if that scores at least as high as a six-word exact match.
PREFILTER_WORDS = 128
PREFILTER_SCORE = 6 * MATCH

# Every corpus n-gram probes the Bloom filters, so oversize them by this factor to limit false positives.
_BLOOM_SIZE_FACTOR = 16
_ALIGNMENT_BATCH_CELLS = 1 << 15
_KEY_TYPE = "struct<high: long, low: long>"
_PASSTHROUGH_COLUMNS = {
    "passage_key": _KEY_TYPE,
    "item_key": _KEY_TYPE,
    "item_words": "int",
    "needed": "double",
    "whole": "boolean",
}


def _hash_words(words: str) -> Column:
    """Return a 128-bit hash of the word array column named by `words`."""
    return F.struct(
        F.xxhash64(words).alias("high"), F.xxhash64(F.lit(1), words).alias("low")
    )


def _prepare_benchmark_items(benchmark: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return each item's `words`, word count and `item_key`, and the `places`, `lengths` and `grams` of its n-grams."""

    def tokenize_items(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        starts, lengths, ngrams = extract_ngrams(words, seeding.lengths)
        counts = np.diff(np.searchsorted(starts, words.offsets))
        return {
            "item_id": batch["item_id"],
            "words": to_list_array(words.hashes, words.counts),
            "places": to_list_array(
                starts - np.repeat(words.offsets[:-1], counts), counts
            ),
            "lengths": to_list_array(lengths, counts),
            "grams": to_list_array(ngrams, counts),
        }

    schema = "item_id bigint, words array<bigint>, places array<int>, lengths array<int>, grams array<bigint>"
    items = map_texts(
        deduplicate_by_id(select_id_and_text(benchmark, "item_id"), "item_id"),
        tokenize_items,
        schema,
    )
    return items.filter(F.size("grams") > 0).withColumns(
        {"item_key": _hash_words("words"), "item_words": F.size("words")}
    )


def _extract_candidate_passages(
    texts: DataFrame,
    ngram_filter: Broadcast,
    seed_filter: Broadcast,
    seeding: SeedConfig,
    radius: int,
) -> DataFrame:
    """Extract passages within `radius` words of a candidate seed, with seed positions (`places`) and hashes (`grams`)."""

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        hits, _, ngrams = extract_ngrams(words, seeding.lengths, ngram_filter.value)
        is_seed = might_contain(seed_filter.value, ngrams)
        hits, ngrams = hits[is_seed], ngrams[is_seed]
        doc_indices = np.searchsorted(words.offsets, hits, "right") - 1
        positions = hits - words.offsets[doc_indices]
        first_hits = np.flatnonzero(
            (np.diff(doc_indices, prepend=-1) > 0)
            | (np.diff(positions, prepend=0) > 2 * radius)
        )
        counts = np.diff(first_hits, append=len(hits))
        doc_indices = doc_indices[first_hits]
        starts = np.maximum(positions[first_hits] - radius, 0)
        lengths = (
            np.minimum(
                positions[first_hits + counts - 1] + radius, words.counts[doc_indices]
            )
            - starts
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "passage_begin": starts,
            "passage": to_list_array(
                words.hashes[
                    concat_ranges(words.offsets[doc_indices] + starts, lengths)
                ],
                lengths,
            ),
            "places": to_list_array(positions - np.repeat(starts, counts), counts),
            "grams": to_list_array(ngrams, counts),
        }

    schema = "doc_id long, passage_begin int, passage array<long>, places array<int>, grams array<long>"
    return map_texts(texts, extract_passages, schema).withColumn(
        "passage_key", _hash_words("passage")
    )


def _pairs(
    passages: DataFrame, seeds: DataFrame, items: DataFrame, extension: int
) -> DataFrame:
    """Pair the item `words` within `extension` of a seed group with the passage `window` they could align to.

    Seeds are grouped if they imply a similar item offset in the passage, to within about the item's length.
    """
    hits = passages.select(
        "passage_key", F.inline(F.arrays_zip("places", "grams")).alias("place", "gram")
    )
    hot_seed_matches = lookup_join(
        hits, seeds.filter("hot"), ["gram"], ["passage_key", "place"]
    )
    position = F.col("place")
    first = F.col("first")
    last = F.col("last")
    windows = (
        hits.join(seeds.filter(~F.col("hot")), "gram")
        .unionByName(hot_seed_matches)
        .groupBy(
            "passage_key",
            "item_key",
            F.floor((position - first) / F.least("item_words", F.lit(4 * extension))),
        )
        .agg(
            F.greatest(F.min(position - _MAX_SPAN_FACTOR * last), F.lit(0)).alias(
                "begin"
            ),
            F.max(position + _MAX_SPAN_FACTOR * (F.col("item_words") - first)).alias(
                "end"
            ),
            F.greatest(F.min(first) - extension, F.lit(0)).alias("item_begin"),
            (F.max(last) + extension).alias("item_end"),
        )
    )
    window = F.slice("passage", F.col("begin") + 1, F.col("end") - F.col("begin"))
    words = F.slice(
        "words", F.col("item_begin") + 1, F.col("item_end") - F.col("item_begin")
    )
    return (
        windows.join(passages, "passage_key")
        .select(
            "passage_key",
            "item_key",
            "item_begin",
            "item_end",
            "begin",
            window.alias("window"),
        )
        .join(items, "item_key")
        .withColumns({"words": words, "whole": F.size(words) == F.col("item_words")})
        .select(*_PASSTHROUGH_COLUMNS, "begin", "window", "words")
    )


def smith_waterman(
    items: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score and window start and end of the best local alignment for each row of `items` and `windows`.

    Vectorized across pairs, one item word at a time. Each cell packs its score in the high 32 bits
    and its alignment start in the low 32 bits, so maxima carry the start and no traceback is needed.
    """
    columns = np.arange(windows.shape[1] + 1)
    gap_penalties = (GAP << 32) * columns
    cells = np.tile(columns, (len(windows), 1))
    column_max = cells.copy()
    for words in items.T:
        diagonal = cells[:, :-1] + np.where(
            windows == words[:, None], MATCH << 32, MISMATCH << 32
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + (GAP << 32)), columns[1:]
        )
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(column_max, cells, out=column_max)
    ends = (column_max >> 32).argmax(axis=1)
    best_cells = column_max[np.arange(len(column_max)), ends]
    return best_cells >> 32, best_cells & 0xFFFFFFFF, ends


def _align_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        # Batch pairs of similar size together to minimize padding.
        sizes = np.maximum(
            batch["window"].value_lengths(), batch["words"].value_lengths()
        )
        order = np.argsort(sizes)
        for start, end in chunk_by_weight(
            sizes[order] * (1 + sizes[order] // 256), _ALIGNMENT_BATCH_CELLS
        ):
            pairs = batch.take(order[start:end])
            items = from_list_array(pairs["words"])
            windows = from_list_array(pairs["window"])
            scores, starts, ends = smith_waterman(
                pad_rows(*items, fill=-1), pad_rows(*windows, fill=-2)
            )
            yield {
                **{name: pairs[name] for name in _PASSTHROUGH_COLUMNS},
                "score": scores,
                "begin_word": pairs["begin"].to_numpy() + starts,
                "end_word": pairs["begin"].to_numpy() + ends,
            }


@dataclass(frozen=True)
class _LeakSearch:
    """Search state: the distinct `items`, with Bloom filters of all their n-grams (`known`) and seeds (`chosen`)."""

    items: DataFrame
    known: Broadcast
    chosen: Broadcast
    seeding: SeedConfig
    store: MaterializeFn

    def alignments(
        self, texts: DataFrame, seeds: DataFrame, extension: int
    ) -> DataFrame:
        """Return, per `doc_id`, the `whole`-item alignments that count as leaks and partial ones that pass the prefilter."""
        doc_passages = self.store(
            _extract_candidate_passages(
                texts,
                self.known,
                self.chosen,
                self.seeding,
                _MAX_SPAN_FACTOR * extension,
            )
        )
        passages = self.store(
            doc_passages.drop("doc_id", "passage_begin").dropDuplicates(["passage_key"])
        )
        schema = ", ".join(
            [
                *map(" ".join, _PASSTHROUGH_COLUMNS.items()),
                "score long, begin_word long, end_word long",
            ]
        )
        aligned = map_batches(
            _pairs(passages, seeds, self.items, extension), _align_batches, schema
        )
        meets_threshold = (F.col("score") >= F.col("needed")) | ~F.col("whole") & (
            F.col("score") >= PREFILTER_SCORE
        )
        matches = self.store(aligned.filter(meets_threshold)).join(
            doc_passages, "passage_key"
        )
        doc_offsets = (
            (F.col(name) + F.col("passage_begin")).alias(name)
            for name in ("begin_word", "end_word")
        )
        return matches.select(
            "doc_id", "item_key", "item_words", "whole", "score", *doc_offsets
        )

    def leaks(
        self, texts: DataFrame, seeds: DataFrame, max_item_words: int
    ) -> DataFrame:
        """Align around all seeds, then realign in full the long items that passed the prefilter."""
        first_pass = self.alignments(texts, seeds, min(max_item_words, PREFILTER_WORDS))
        if max_item_words <= PREFILTER_WORDS:
            return first_pass
        candidates = self.store(first_pass.filter(~F.col("whole")))
        candidate_seeds = self.store(seeds.join(candidates, "item_key", "left_semi"))
        return first_pass.filter("whole").union(
            self.alignments(
                semi_join_ids(texts, candidates), candidate_seeds, max_item_words
            )
        )


def _select_best_alignments(leaks: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the best alignment per document and `item_key`, then join it to every item with that key."""
    similarity = F.col("score") / (MATCH * F.col("item_words"))
    alignment = F.struct(
        "score", similarity.alias("similarity"), "begin_word", "end_word"
    )
    best = F.min_by(
        alignment, F.struct(-F.col("score"), "begin_word", "end_word")
    ).alias("best")
    best_by_key = leaks.groupBy("doc_id", "item_key").agg(best)
    with_item_ids = lookup_join(
        best_by_key, items.select("item_key", "item_id"), ["item_key"], ["doc_id"]
    )
    return with_item_ids.select("doc_id", "item_id", "best.*")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.4,
    min_words: int = 8,
    max_required_words: int = 20,
    seeding: SeedConfig = SeedConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item leaked into it, with their best alignment.

    The output has `doc_id`, `item_id`, `score`, `similarity` (the score divided by that of an exact
    copy) and the aligned word range in the document, `begin_word` to `end_word` (exclusive). Ties go
    to the earliest alignment. A pair is reported if it scores at least as high as an exact copy of a
    `min_similarity` fraction of the item. That length is raised to `min_words`, then capped at
    `max_required_words` and at the item's length.

    Case, whitespace and punctuation are ignored. Texts and items that are null or shorter than a seed
    never match; long ones are not truncated. In both inputs, rows with a null id are dropped, duplicate
    ids keep the lexicographically smallest text, and other columns are ignored. The result is empty
    if either input is empty.
    """
    spark = documents.sparkSession
    texts = deduplicate_by_id(select_id_and_text(documents))
    item_length = F.col("item_words")
    required_words = F.least(
        F.greatest(min_similarity * item_length, F.lit(min_words)),
        F.lit(max_required_words),
        item_length,
    )
    thresholds = {
        "needed": (MATCH * required_words).cast("double"),
        "stretch": F.ceil(required_words).cast("int"),
    }

    def broadcast_bloom_filter(ngrams: DataFrame, count: int) -> Broadcast:
        return spark.sparkContext.broadcast(
            build_bloom_filter(
                ngrams, "gram", _BLOOM_SIZE_FACTOR * count, seeding.filter_words
            )
        )

    with workspace(spark) as materialize:
        all_items = materialize(
            _prepare_benchmark_items(benchmark, seeding).withColumns(thresholds)
        )
        items = materialize(all_items.drop("item_id").dropDuplicates(["item_key"]))
        max_item_words, num_ngrams = (
            value or 1
            for value in items.agg(F.max(item_length), F.sum(F.size("grams"))).first()
        )
        ngram_filter = broadcast_bloom_filter(
            items.select(F.explode("grams").alias("gram")), num_ngrams
        )
        seeds = choose_seeds(texts, items, ngram_filter, seeding, materialize)
        search = _LeakSearch(
            items,
            ngram_filter,
            broadcast_bloom_filter(seeds, num_ngrams),
            seeding,
            materialize,
        )
        return spilled(
            _select_best_alignments(
                search.leaks(texts, seeds, max_item_words), all_items
            )
        )


def contamination_by_document(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with `contaminated`, `n_items` and its most similar match in `leaks` (nulls if none)."""
    details = F.struct("item_id", "score", "similarity", "begin_word", "end_word")
    best_match = F.min_by(
        details,
        F.when(F.col("item_id").isNotNull(), F.struct(-F.col("similarity"), "item_id")),
    )
    combined = leaks.unionByName(
        documents.select("doc_id").dropna(), allowMissingColumns=True
    )
    grouped = combined.groupBy("doc_id").agg(
        F.count("item_id").alias("n_items"), best_match.alias("closest")
    )
    return grouped.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
    )
