"""A size-bounded Bloom filter, built with Spark and queried with NumPy on the executors."""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.words import hash_to_counter_index

# Default maximum filter size in 64-bit words: 32 MB, enough for about 20 million items.
MAX_WORDS = 1 << 22
# Offsets of the 6-bit hash fields that select which bits an item sets within its single word.
_HASH_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(
    df: DataFrame, column: str, expected_items: int, max_words: int = MAX_WORDS
) -> np.ndarray:
    """Build a filter for about `expected_items` 64-bit hashes in `column`. Too small a `max_words` increases false positives."""
    num_words = 1 << max(min(expected_items // 2, max_words), 1).bit_length() - 1
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.expr(f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))")
            for shift in _HASH_SHIFTS
        ),
    )
    nonzero_words = (
        df.groupBy(F.col(column).bitwiseAND(num_words - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom.view(np.uint64)


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each of the unsigned `hashes` may be in the filter. There are no false negatives."""
    bitmask = reduce(
        operator.or_, (np.uint64(1) << (hashes >> shift & 63) for shift in _HASH_SHIFTS)
    )
    return bloom[hash_to_counter_index(hashes, len(bloom))] & bitmask == bitmask
