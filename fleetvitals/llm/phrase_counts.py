"""Exact per-language counts of all frequent phrases (word n-grams) in a corpus.

Uses Apriori pruning: a phrase is never more frequent than its subphrases. Each length is counted in
a separate scan, which emits only the n-grams whose prefix and suffix (n-1)-grams are both frequent.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetvitals.llm.common.arrays import GOLDEN_RATIO, mix64, find_true_runs
from fleetvitals.llm.common.bloom import MAX_WORDS, build_bloom_filter, might_contain
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_batches_by_bytes,
    workspace,
)
from fleetvitals.llm.common.words import Words, to_utf8_lines
from fleetvitals.scratch import spilled

UNKNOWN_LANGUAGE = "und"
# Both sets of delimiters separate words; phrase delimiters also end the phrase.
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_IN_WORD, _SPACE, _BREAK = range(3)
_BYTE_KINDS = np.array(
    [
        _BREAK if byte in PHRASE_DELIMITERS else byte in WORD_DELIMITERS
        for byte in range(256)
    ],
    np.uint8,
)
_MAX_BUFFER_BYTES = 24 << 20
_ROWS_PER_BATCH = 1 << 16


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the ASCII-lowercased words of the texts, and a mask of the words after which a phrase can continue."""
    data, offsets = to_utf8_lines(pc.ascii_lower(texts))
    byte_kinds = _BYTE_KINDS.take(data)
    words = Words(data, offsets, *find_true_runs(byte_kinds == _IN_WORD))
    after_break = np.zeros(len(words.starts) + 1, bool)
    after_break[np.searchsorted(words.starts, np.flatnonzero(byte_kinds == _BREAK))] = (
        True
    )
    return words, ~after_break[1:]


def _hash_ngrams(languages: pa.Array, words: Words, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each word, seeded by its language."""
    encoded_languages = languages.dictionary_encode()
    seeds = np.array(
        [
            xxh3_64_intdigest(language.as_buffer())
            for language in encoded_languages.dictionary
        ],
        np.uint64,
    )
    hashes = np.repeat(seeds[encoded_languages.indices], words.counts)
    for shift in range(length):
        hashes = hashes * GOLDEN_RATIO + np.roll(words.hashes, -shift)
    return mix64(hashes)


def _count_candidate_phrases(
    batch: pa.RecordBatch, length: int, bloom_filter: np.ndarray | None
) -> pa.Table:
    """Return `key` and `count` for phrases of `length` words whose prefix and suffix (n-1)-grams pass `bloom_filter`.

    A key is the phrase and language joined by a newline. When `length` is 1, the empty phrase is also
    emitted, with the total word count.
    """

    def build_count_table(
        phrases: pa.Array | str, languages: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "key": pc.binary_join_element_wise(phrases, languages, "\n"),
                "count": counts,
            }
        )

    (words, can_continue), languages = _tokenize(batch["text"]), batch["lang"].cast(
        pa.string()
    )
    is_candidate = np.ones(len(can_continue), bool)
    for shift in range(length - 1):
        is_candidate &= np.roll(can_continue, -shift)
    if bloom_filter is not None:
        maybe_frequent = might_contain(
            bloom_filter, _hash_ngrams(languages, words, length - 1)
        )
        is_candidate &= maybe_frequent & np.roll(maybe_frequent, -1)
    start_indices = np.flatnonzero(is_candidate)
    # In this view of the bytes, words are at even indices and the gaps between them are at odd indices.
    offsets = pa.array(
        np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
        pa.int32(),
    )
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, offsets.buffers()[1], pa.py_buffer(words.data)
    )
    phrases = pc.binary_join_element_wise(
        *(segments.take(2 * (start_indices + shift)) for shift in range(length)), " "
    )
    candidates = build_count_table(
        phrases,
        languages.take(words.owners[start_indices]),
        np.ones(len(start_indices), np.int64),
    )
    return (
        candidates
        if length > 1
        else pa.concat_tables(
            [candidates, build_count_table("", languages, words.counts)]
        )
    )


def _count_phrases_of_length(
    texts: DataFrame, length: int, bloom_filter: np.ndarray | None, min_count: int
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def flush_buffer(buffer: list[pa.Table]) -> Iterator[Columns]:
        sums = (
            pa.concat_tables(buffer)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer.clear()
        for batch in sums.to_batches(_ROWS_PER_BATCH):
            yield {"key": batch["key"], "count": batch["count_sum"]}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for batch in slice_batches_by_bytes(batches):
            buffer.append(
                _count_candidate_phrases(batch, length, broadcast_filter.value)
            )
            buffered_bytes += buffer[-1]["key"].nbytes
            if buffered_bytes >= _MAX_BUFFER_BYTES:
                yield from flush_buffer(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush_buffer(buffer)

    # Tasks already pre-aggregate their counts, so repartition first to skip Spark's map-side aggregation.
    partial_counts = map_batches(
        texts, count_partition, "key string, count bigint"
    ).repartition("key")
    totals = (
        partial_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    key_parts = F.split("key", "\n", 2)
    num_words = F.when(key_parts[0] == "", 0).otherwise(length)
    return totals.select(
        key_parts[1].alias("lang"),
        key_parts[0].alias("phrase"),
        num_words.alias("words"),
        "count",
    )


def _build_phrase_bloom_filter(
    phrases: DataFrame, length: int, filter_words: int
) -> np.ndarray:
    def hash_phrases(batch: pa.RecordBatch) -> Columns:
        words, _ = _tokenize(batch["text"])
        return {
            "hash": _hash_ngrams(batch["lang"], words, length)[::length].view(np.int64)
        }

    non_empty_phrases = phrases.filter(F.col("phrase") != "").select(
        "lang", F.col("phrase").alias("text")
    )
    return build_bloom_filter(
        map_texts(non_empty_phrases, hash_phrases, "hash bigint"),
        "hash",
        phrases.count(),
        filter_words,
    )


def count_phrases(
    documents: DataFrame, min_count: int, max_words: int, filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `lang`, `phrase`, `words` and `count` for phrases of up to `max_words` words seen at least `min_count` times.

    Text is ASCII-lowercased and split on `WORD_DELIMITERS`, and phrases never span `PHRASE_DELIMITERS`.
    Overlapping occurrences are all counted. The empty phrase (0 words) holds its language's total word count.

    Frequent subphrases are broadcast as a Bloom filter of at most `filter_words` 64-bit words. The filter
    only affects performance: phrases are counted by their text, so a saturated filter just increases the shuffle size.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        language.alias("lang"), F.col("text").cast("string").alias("text")
    )
    counts_by_length: list[DataFrame] = []
    with workspace(documents.sparkSession):
        for length in range(1, max_words + 1):
            bloom_filter = (
                _build_phrase_bloom_filter(
                    counts_by_length[-1], length - 1, filter_words
                )
                if counts_by_length
                else None
            )
            counts_by_length.append(
                spilled(
                    _count_phrases_of_length(texts, length, bloom_filter, min_count)
                )
            )
    return reduce(DataFrame.union, counts_by_length)
