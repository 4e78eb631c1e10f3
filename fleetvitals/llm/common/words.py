"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetvitals.llm.common.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from fleetvitals.llm.common.tasks import (
    Batches,
    sum_partition_arrays,
    slice_batches_by_bytes,
)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
NUM_COUNTERS = 1 << 22


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges `data[start:end]`.

    Text `i` starts at `text_offsets[i]` and ends with a newline.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """Word offsets per text: text `i` contains words `offsets[i]` to `offsets[i + 1]` (exclusive)."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_row_indices(self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    @cached_property
    def _windows(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        return self._windows[starts] & BYTE_MASKS.take(lengths, mode="clip")

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            self.bytes_at(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO
        )
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self.bytes_at(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        chunks = mix64(chunks - byte_offsets.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(chunks, lengths_to_offsets(chunk_counts)[:-1])
        )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams, ordered by text, and the n-gram count per text.

        A text with fewer than `n` words yields one n-gram of all its words; a text with no words yields none.
        """
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        rolling_hashes = self.hashes.copy()
        for step in range(1, n):
            short_text_starts = self.offsets[:-1][
                (self.counts > 0) & (self.counts <= step)
            ]
            short_text_hashes = rolling_hashes[short_text_starts]
            rolling_hashes *= GOLDEN_RATIO
            rolling_hashes += padded[step : step + len(rolling_hashes)]
            rolling_hashes[short_text_starts] = short_text_hashes
        counts = np.maximum(self.counts - n + 1, self.counts > 0)
        return mix64(rolling_hashes[concat_ranges(self.offsets[:-1], counts)]), counts

    def strings(self, indices: np.ndarray) -> pa.Array:
        lengths = self.lengths[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)], lengths
        ).view(pa.string())


def to_utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each newline-terminated, and their offsets. Nulls are treated as empty."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = to_utf8_lines(texts)
    return Words(
        data, offsets, *find_true_runs((data != ord(" ")) & (data - ord("\t") > 4))
    )


def lower_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on ASCII whitespace."""
    return split_on_whitespace(pc.utf8_lower(texts))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, treating ASCII, Latin-1, general and CJK punctuation as delimiters."""
    data, offsets = to_utf8_lines(pc.utf8_lower(texts))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_positions = np.flatnonzero(data - 0xE2 < 2)
    in_word[
        lead_positions[data[lead_positions + 1] == 0x80][:, None] + np.arange(3)
    ] = False
    return Words(data, offsets, *find_true_runs(in_word))


def hash_to_counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Map each word hash to a counter index. `num_counters` must be a power of two."""
    return hashes.view(np.int64) & (num_counters - 1)


def count_words(
    documents: DataFrame,
    split_fn: Callable[[pa.Array], Words],
    num_counters: int = NUM_COUNTERS,
) -> np.ndarray:
    """Estimate word frequencies with a fixed number of hashed counters, to distinguish rare words from common ones.

    Colliding words share a counter, so frequencies are never underestimated.
    """
    if num_counters.bit_count() != 1:
        raise ValueError("the number of counters must be a power of two")

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_counters, np.int64)
        for batch in slice_batches_by_bytes(batches):
            np.add.at(
                counts,
                hash_to_counter_index(split_fn(batch["text"]).hashes, num_counters),
                1,
            )
        return counts

    return sum_partition_arrays(documents.select("text"), count_partition, num_counters)
