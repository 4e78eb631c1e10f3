"""Group the tokens that two tokenizers produce for the same text, using pointer jumping.

A and B tokens with overlapping byte ranges belong to the same group, so groups end exactly at the token
boundaries both tokenizers share. Each token points to the last token it overlaps on the other side.
These pointers lead rightwards to the group's final token, and pointer doubling finds it for all
tokens at once, in a number of steps logarithmic in the length of the longest group.
"""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetvitals.llm.common.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from fleetvitals.llm.common.tokenizing import ID_TYPE, EncodedTexts, TokenIdCache
from fleetvitals.llm.common.words import Words, to_utf8_lines

# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SENTENCEPIECE_SPACE = "▁"
_PROBE_TEXT = (
    "  It's  one\tof the \r\nfew, 12 345 (in\n\nall) ... naïve  New York of the "
)


class ByteLevelVocabulary:
    """Wraps a byte-level `tokenizers` file. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def token_bytes(self) -> list[bytes]:
        code_point_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        tokens = map(
            self.tokenizer.id_to_token,
            range(max(self.tokenizer.get_vocab().values()) + 1),
        )
        return [
            (token or "").translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class SentencePieceVocabulary:
    """Wraps a SentencePiece model. The model adds its own leading space, so `encode` strips the input's."""

    def __init__(self, definition: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=definition)

    def token_bytes(self) -> list[bytes]:
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self.model.is_byte(piece_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self.model.encode([text[1:] for text in prefixed_texts], num_threads=1)


_VOCABULARY_BY_SUFFIX = {
    ".json": ByteLevelVocabulary,
    ".model": SentencePieceVocabulary,
}


def compute_group_labels(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Given token end offsets, label each A token and then each B token with the index of its group's last A token."""
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    # Two tokens with the same end offset would form a cycle, so the A token points to itself instead.
    is_terminal = b_ends[a_to_b] == a_ends
    successors = np.concatenate(
        [np.where(is_terminal, np.arange(len(a_ends)), len(a_ends) + a_to_b), b_to_a]
    )
    while not np.array_equal(doubled := successors[successors], successors):
        successors = doubled
    return successors


def _split_space_prefixed_words(prefixed_texts: pa.Array) -> Words:
    """Split space-prefixed texts before each later space, unless it follows whitespace or ends the text."""
    data, offsets = to_utf8_lines(prefixed_texts)
    spaces = np.flatnonzero(data == ord(" "))
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_multibyte_space = (data.take(spaces - 2, mode="clip") == 0xC2) | (
        data.take(spaces - 3, mode="clip") - 0xE1 < 3
    )
    is_word_start = np.zeros(len(data), bool)
    is_word_start[spaces[(data[spaces - 1] > ord(" ")) & ~after_multibyte_space]] = True
    non_empty = np.flatnonzero(np.diff(offsets) > 1)
    is_word_start[offsets[non_empty + 1] - 2] = False
    is_word_start[offsets[non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    ends = np.roll(starts, -1)
    ends[np.searchsorted(starts, offsets[non_empty + 1]) - 1] = (
        offsets[non_empty + 1] - 1
    )
    return Words(data, offsets, starts, ends)


class TokenAligner:
    """Encodes texts with two tokenizers and orders the tokens by group, with A before B within each group.

    A token is stored as twice its id, plus 1 if it belongs to B. If neither tokenizer merges across the
    space before a word, each executor aligns a word once and caches the result.
    """

    def __init__(self, a_file: str, b_file: str) -> None:
        paths = Path(a_file), Path(b_file)
        if unsupported := [
            path.name for path in paths if path.suffix not in _VOCABULARY_BY_SUFFIX
        ]:
            raise ValueError(
                f"{unsupported} must be byte-level .json files or SentencePiece .model files"
            )
        self.definitions = [(path.suffix, path.read_bytes()) for path in paths]

    @cached_property
    def _vocabularies(self) -> list[ByteLevelVocabulary | SentencePieceVocabulary]:
        return [
            _VOCABULARY_BY_SUFFIX[suffix](definition)
            for suffix, definition in self.definitions
        ]

    @cached_property
    def _spellings(self) -> list[pa.Array]:
        """A token-to-bytes lookup table for each side. Tokens from the other side map to empty bytes."""
        bytes_by_side = [vocabulary.token_bytes() for vocabulary in self._vocabularies]
        tables = [[b""] * 2 * max(map(len, bytes_by_side)) for _ in bytes_by_side]
        for side, (table, token_bytes) in enumerate(
            zip(tables, bytes_by_side, strict=True)
        ):
            table[side : 2 * len(token_bytes) : 2] = token_bytes
        return [pa.array(table, pa.binary()) for table in tables]

    @cached_property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that fits the ids of both vocabularies."""
        return np.dtype("<u2") if len(self._spellings[0]) <= 2 << 16 else ID_TYPE

    @cached_property
    def _cache(self) -> TokenIdCache | None:
        """A per-word cache, or None if a token or the probe text shows that tokenization crosses word boundaries."""
        if any(
            pc.any(pc.match_substring_regex(table, r"[!-~] ")).as_py()
            for table in self._spellings
        ):
            return None
        cache = TokenIdCache()
        probe = pa.array([_PROBE_TEXT])
        by_word = cache.ids_of(_split_space_prefixed_words(probe), self._align_whole)
        return (
            cache if np.array_equal(by_word[0], self._align_whole(probe)[0]) else None
        )

    def _spell(
        self,
        side: int,
        tokens: np.ndarray,
        counts: np.ndarray,
        prefixed_texts: pa.Array,
    ) -> tuple[np.ndarray, ...]:
        """Decode one side's tokens and return whether each text round-trips, along with every token's byte offset."""
        data, offsets = from_binary_array(self._spellings[side].take(tokens))
        decoded = to_binary_array(data, np.diff(offsets[lengths_to_offsets(counts)]))
        return np.asarray(pc.equal(decoded, prefixed_texts.view(pa.binary()))), offsets

    def _align_whole(self, prefixed_texts: pa.Array) -> EncodedTexts:
        texts, sides, is_lossless = (
            prefixed_texts.to_pylist(),
            [],
            np.ones(len(prefixed_texts), bool),
        )
        for side, vocabulary in enumerate(self._vocabularies):
            encodings = vocabulary.encode(texts)
            tokens = np.fromiter(chain.from_iterable(encodings), ID_TYPE) << 1 | side
            counts = np.fromiter(map(len, encodings), np.int64)
            round_trips, offsets = self._spell(side, tokens, counts, prefixed_texts)
            is_lossless &= round_trips
            sides.append((tokens, counts, np.diff(offsets)))
        # Texts that round-trip have the same bytes on both sides, so they can be aligned as one concatenated text.
        masked_sides = [
            (tokens, lengths, np.repeat(is_lossless, counts))
            for tokens, counts, lengths in sides
        ]
        labels = compute_group_labels(
            *(np.cumsum(lengths[mask]) for _, lengths, mask in masked_sides)
        )
        tokens = np.concatenate([tokens[mask] for tokens, _, mask in masked_sides])
        return (
            tokens[np.argsort(labels, kind="stable")],
            sum(counts for _, counts, _ in sides) * is_lossless,
        )

    def align(self, texts: pa.Array) -> EncodedTexts:
        """Prefix each text with a space and return its aligned tokens. Texts that are null, empty or do not round-trip have none."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        if not self._cache:
            return self._align_whole(prefixed_texts)
        tokens, counts = self._cache.ids_of(
            _split_space_prefixed_words(prefixed_texts), self._align_whole
        )
        # The cache is keyed by word hash and can have collisions, so realign any text that does not round-trip.
        mismatched = np.flatnonzero(~self._spell(0, tokens, counts, prefixed_texts)[0])
        if not len(mismatched):
            return tokens, counts
        starts = lengths_to_offsets(counts)[:-1]
        realigned, counts[mismatched] = self._align_whole(
            prefixed_texts.take(mismatched)
        )
        starts[mismatched] = len(tokens) + lengths_to_offsets(counts[mismatched])[:-1]
        return (
            np.concatenate([tokens, realigned])[concat_ranges(starts, counts)],
            counts,
        )
