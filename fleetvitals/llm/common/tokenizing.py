"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from fleetvitals.llm.common.arrays import lengths_to_offsets, concat_ranges, reduce_rows
from fleetvitals.llm.common.words import (
    Words,
    hash_to_counter_index,
    split_on_whitespace,
)

# Token ids are serialized between Python and Spark as one binary value per row, using this dtype.
ID_TYPE = np.dtype("<u4")
# The flattened token ids of a batch of texts, and the token count per text.
EncodedTexts = tuple[np.ndarray, np.ndarray]

CACHED_WORDS = 1 << 22
CACHED_IDS = 1 << 24
_WHITESPACE_PROBE = " It's  one\tof the\r\nfew, 12 (in\n\nall) . "

# A stem is a word's leading run of these Latin and Cyrillic letters, followed by ASCII punctuation, a digit or nothing.
_STEM_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x410, 0x450)])
    )
)
_STEM_SUFFIX_PATTERN = (
    f"^(?P<stem>[{_STEM_LETTERS}]+)(?P<rest>|[[:punct:][:digit:]].*)$"
)
_STEM_PROBE = " ".join(
    f"{char} a{char} Th{char}s" for char in _STEM_LETTERS + punctuation + digits
)
_STEMS_PER_TEXT = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> EncodedTexts:
    rows = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(rows), ID_TYPE), np.fromiter(
        map(len, rows), np.int64
    )


class TokenIdCache:
    """Fixed-size cache of the token ids of recent words, keyed by a 64-bit word hash.

    Uses 128 MB at full size. A smaller `size_fraction` saves memory but causes more cache misses.
    """

    def __init__(self, size_fraction: float = 1) -> None:
        max_words, self.room = (
            max(int(size_fraction * full_size), 1)
            for full_size in (CACHED_WORDS, CACHED_IDS)
        )
        # Each slot holds a word hash and a packed span: the pool offset (high 32 bits) and token count (low 32 bits).
        self.slots = np.zeros((1 << max_words.bit_length() - 1, 2), np.int64)
        self.pool = np.zeros(self.room, ID_TYPE)
        self.used = 0

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, self.used + len(ids))
        self.pool[self.used : self.used + len(ids)] = ids
        spans = (self.used + lengths_to_offsets(counts)[:-1]) << 32 | counts
        self.used += len(ids)
        slots, first_indices = np.unique(
            hash_to_counter_index(hashes, len(self.slots)), return_index=True
        )
        self.slots[slots] = np.column_stack([hashes, spans])[first_indices]
        return spans

    def _looked_up(
        self, words: Words, encode_misses: Callable[[pa.Array], EncodedTexts]
    ) -> EncodedTexts:
        hashes = words.hashes.view(np.int64)
        cached_hashes, spans = self.slots.take(
            hash_to_counter_index(hashes, len(self.slots)), axis=0
        ).T
        misses = np.flatnonzero(cached_hashes != hashes)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            spans[misses] = self._remember(
                new_hashes, *encode_misses(words.strings(misses[first_indices]))
            )[inverse]
        counts = spans & 0xFFFFFFFF
        return self.pool.take(concat_ranges(spans >> 32, counts)), reduce_rows(
            np.add, counts, words.offsets
        )

    def ids_of(
        self, words: Words, encode_misses: Callable[[pa.Array], EncodedTexts]
    ) -> EncodedTexts:
        """Return the concatenated token ids of each text's words, calling `encode_misses` for uncached words."""
        if self.used >= self.room:
            self.slots[:], self.used = 0, 0
        return self._looked_up(words, encode_misses)


class _WordCache(TokenIdCache):
    """Token id cache that encodes texts word by word."""

    def __init__(self, tokenizer: Tokenizer, size_fraction: float = 1) -> None:
        super().__init__(size_fraction)
        self.tokenizer = tokenizer

    def _encode_words(self, words: pa.Array) -> EncodedTexts:
        return _encode(self.tokenizer, words.to_pylist())

    def encode(self, texts: pa.Array) -> EncodedTexts:
        return self.ids_of(split_on_whitespace(texts), self._encode_words)


class _StemCache(_WordCache):
    """Cache for uncased byte-level tokenizers that split letters from non-letters and use an end-of-word suffix.

    An uncached word is looked up as its lowercase stem plus its suffix, so "Word," and "word."
    share a cache entry. Stems need no normalization or splitting, and their final tokens mark the
    word boundaries, so many stems can be passed to the tokenizer's model as a single text.
    """

    def __init__(self, tokenizer: Tokenizer, size_fraction: float = 1) -> None:
        super().__init__(tokenizer, size_fraction)
        self.stem_tokenizer = Tokenizer(tokenizer.model)
        pre_tokenizers = [
            CharDelimiterSplit(" "),
            ByteLevel(add_prefix_space=False, use_regex=False),
        ]
        self.stem_tokenizer.pre_tokenizer = Sequence(pre_tokenizers)
        vocabulary = tokenizer.get_vocab()
        end_suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(end_suffix)
            ]
        ] = True

    def _encode_stems(self, stems: pa.Array) -> EncodedTexts:
        groups = pa.ListArray.from_arrays(
            [*range(0, len(stems), _STEMS_PER_TEXT), len(stems)], stems
        )
        ids, _ = _encode(self.stem_tokenizer, pc.binary_join(groups, " ").to_pylist())
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _encode_parts(self, parts: pa.Array) -> EncodedTexts:
        is_stem = np.asarray(pc.match_substring_regex(parts, f"^[{_STEM_LETTERS}]+$"))
        encoded = self._encode_stems(parts.filter(is_stem)), super()._encode_words(
            parts.filter(~is_stem)
        )
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        order = (
            np.where(is_stem, np.cumsum(is_stem), is_stem.sum() + np.cumsum(~is_stem))
            - 1
        )
        return (
            ids[concat_ranges(lengths_to_offsets(counts)[order], counts[order])],
            counts[order],
        )

    def _encode_words(self, words: pa.Array) -> EncodedTexts:
        stems, suffixes = pc.extract_regex(words, _STEM_SUFFIX_PATTERN).flatten()
        split_words = pc.binary_join_element_wise(pc.utf8_lower(stems), suffixes, " ")
        return self._looked_up(
            split_on_whitespace(pc.coalesce(split_words, words)), self._encode_parts
        )


class TextEncoder:
    """Encode whole texts without added special tokens and append `end_id` to each. Nulls are treated as empty.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so each
    executor caches words instead of encoding every occurrence. `cache_share` scales its `TokenIdCache`.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, cache_share: float = 1
    ) -> None:
        self.definition = tokenizer_json
        self.end_id = end_id
        self.cache_share = cache_share

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> _WordCache | None:
        """The fastest cache that matches the tokenizer's output on the probe texts, or None if caching is unsafe."""
        text_ids, word_ids = (
            _encode(self._tokenizer, texts)[0]
            for texts in ([_WHITESPACE_PROBE], _WHITESPACE_PROBE.split())
        )
        preserves_whitespace = _encode(self._tokenizer, [" \t\n\v\f\r"])[
            0
        ].size or not np.array_equal(text_ids, word_ids)
        if preserves_whitespace:
            return None
        end_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if end_suffix and all(
            self._tokenizer.token_to_id(byte + end_suffix)
            for byte in ByteLevel.alphabet()
        ):
            cache = _StemCache(self._tokenizer, self.cache_share)
            if np.array_equal(
                cache.encode(pa.array([_STEM_PROBE]))[0],
                _encode(self._tokenizer, [_STEM_PROBE])[0],
            ):
                return cache
        return _WordCache(self._tokenizer, self.cache_share)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Return the flattened token ids of all texts and the token count per text."""
        if self._cache:
            ids, counts = self._cache.encode(texts)
        else:
            ids, counts = _encode(self._tokenizer, texts.fill_null("").to_pylist())
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int, cache_share: float = 1
) -> Broadcast:
    """Broadcast a `TextEncoder` so that executors do not need access to the vocabulary file."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        TextEncoder(tokenizer_json, end_id, cache_share)
    )
