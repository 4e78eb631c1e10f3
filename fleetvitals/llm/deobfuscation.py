"""Restore words obfuscated by leetspeak, homoglyphs, spacing or repetition, using a noisy channel model.

Each character of a candidate word can be kept, replaced by a letter it resembles, or dropped.
These choices form a lattice, and the Viterbi algorithm finds the lowest-cost path under the
channel costs plus a character 4-gram model of the corpus. Decoding is vectorized across all
words in a batch, one position at a time.
"""

import unicodedata
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetvitals.llm.common.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_starts,
    find_true_runs,
)
from fleetvitals.llm.common.tasks import (
    Batches,
    sum_partition_arrays,
    slice_batches_by_bytes,
)

# Leetspeak digits and symbols, mapped to the letters they can represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"!": "i", "$": "s", "*": "aeiou", "+": "t", "@": "a", "|": "il"},
}
# Cyrillic (first row) and Greek (second row) letters, mapped to the Latin letters they resemble in lower or upper case.
NON_LATIN_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
}
# Symbols that can represent a letter at the end of a word; other trailing symbols are treated as punctuation.
WORD_FINAL_SYMBOLS = "$+@"
# Separators, other than spaces, that may be inserted between the letters of a word.
JOINERS = "-./_~"

# Costs are negative log-probabilities, in eighths of a nat.
COST_PER_NAT = 8
REPLACE_HOMOGLYPH_COST = 1 * COST_PER_NAT
REPLACE_NON_LATIN_COST = 3 * COST_PER_NAT
KEEP_HOMOGLYPH_COST = 3 * COST_PER_NAT
KEEP_SPACING_COST = 2 * COST_PER_NAT
DROP_SPACING_COST = 0
DROP_ELONGATION_COST = 1
DROP_JOINER_COST = 2 * COST_PER_NAT
DROP_DOUBLE_COST = 5 * COST_PER_NAT
DROP_HOMOGLYPH_COST = 7 * COST_PER_NAT
DROP_SPLIT_COST = 5 * COST_PER_NAT
DROP_LETTER_COST = 30 * COST_PER_NAT

# Model alphabet: 0 is the word boundary, 1-26 are a-z, and all other letters share the remaining symbols.
NUM_SYMBOLS = 48
_NUM_STATES = NUM_SYMBOLS**3
_LETTER, _DIGIT, _SYMBOL, _FINAL, _JOINER, _SPACE = (1 << bit for bit in range(6))
_DROPPED_CODE_POINT = 0x110000
_MAX_LATIN_CODE_POINT = 0x24F
# Characters at or above this code point have no substitutions.
_MAX_MAPPED_CODE_POINT = 0x4FF
# Maximum number of spaces and joiners between spaced-out letters.
_MAX_SPACING = 5
# Longer character runs are not real words and are decoded in segments of this length.
_MAX_SPAN = 96
_CHUNK_SIZE = 1 << 20
_PATHS_PER_BATCH = 1 << 19


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables indexed by code point: character class flags, model symbol and arc emissions.

    Emissions cover code points up to `_MAX_MAPPED_CODE_POINT` and every arc except the first.
    """
    is_letter = np.array(
        [unicodedata.category(chr(code))[0] in "LM" for code in range(1 << 16)]
    )
    char_flags = is_letter.astype(np.uint8) * _LETTER
    chars_by_flag = {
        _DIGIT: "0123456789",
        _FINAL: WORD_FINAL_SYMBOLS,
        _JOINER: JOINERS,
        _SPACE: " ",
    }
    chars_by_flag[_SYMBOL] = [
        character for character in HOMOGLYPHS if not character.isdigit()
    ]
    for flag, characters in chars_by_flag.items():
        char_flags[list(map(ord, characters))] |= flag
    symbols = ((27 + np.arange(1 << 16) % (NUM_SYMBOLS - 27)) * is_letter).astype(
        np.uint8
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    emissions = np.zeros(
        (_MAX_MAPPED_CODE_POINT + 1, 2 + max(map(len, HOMOGLYPHS.values()))), np.uint32
    )
    emissions[:, 1] = _DROPPED_CODE_POINT
    unaccented = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, _MAX_MAPPED_CODE_POINT)
    }
    accented_to_ascii = {
        character: base for character, base in unaccented.items() if "a" <= base <= "z"
    }
    for character, substitutions in (
        HOMOGLYPHS | NON_LATIN_HOMOGLYPHS | accented_to_ascii
    ).items():
        emissions[ord(character), 2 : 2 + len(substitutions)] = list(
            map(ord, substitutions)
        )
    return char_flags, symbols, emissions


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each lowercased and newline-terminated, and their offsets."""
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    codes = np.frombuffer("\n".join([*lowercased, ""]).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(np.fromiter(map(len, lowercased), np.int64) + 1)


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    """Return the value `offset` positions before each element, padding with zeros."""
    return np.concatenate([np.zeros(offset, values.dtype), values])[: len(values)]


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    """Return the value `offset` positions after each element, padding with zeros."""
    return np.concatenate([values, np.zeros(offset, values.dtype)])[offset:]


def _smooth_probabilities(
    counts: np.ndarray, lower_order_probs: np.ndarray
) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities by interpolating per-context `counts` with `lower_order_probs`."""
    num_distinct = np.maximum(
        np.count_nonzero(counts, axis=-1, keepdims=True), 1
    ).astype(np.float32)
    return (counts + num_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model with Witten-Bell smoothing and return the cost of each 4-gram."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(_NUM_STATES * NUM_SYMBOLS, np.int64)
        for batch in slice_batches_by_bytes(batches):
            symbols = _build_character_tables()[1].take(
                _to_code_points(batch["text"])[0], mode="clip"
            )
            ngrams, in_word = symbols.astype(np.int32), True
            for offset in (1, 2, 3):
                previous = _lag(symbols, offset) * in_word
                ngrams += previous * np.int32(NUM_SYMBOLS**offset)
                in_word = previous != 0
            np.add.at(counts, ngrams, 1)
        return counts

    counts = sum_partition_arrays(
        documents.select("text"), count_partition, _NUM_STATES * NUM_SYMBOLS, np.float32
    )
    # Consecutive word boundaries collapse into one, so repeats have zero count and zero cost.
    counts[0] = 0
    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS, np.float32)
    for order in (1, 2, 3):
        probs = _smooth_probabilities(
            counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0), probs
        )
    # Process the 4-grams one leading symbol at a time to avoid another full copy of the counts on the driver.
    costs = np.empty(len(counts), np.uint8)
    for count_slice, cost_slice in zip(
        counts.reshape([NUM_SYMBOLS] * 4), costs.reshape(NUM_SYMBOLS, -1), strict=True
    ):
        cost_slice[:] = np.rint(
            -COST_PER_NAT
            * np.log(
                np.maximum(_smooth_probabilities(count_slice, probs).ravel(), 1e-7)
            )
        )
    costs[0] = 0
    return costs


class _Lattice(NamedTuple):
    """Decoding lattice: candidate word `lengths`, and each character's text position (`places`) and code point (`codes`).

    A character's first arc keeps it, its second drops it, and any others substitute a letter.
    `arcs` is the arc count per character; the three rows of `costs` are the keep, drop and substitution costs.
    """

    lengths: np.ndarray
    places: np.ndarray
    codes: np.ndarray
    arcs: np.ndarray
    costs: np.ndarray


def _find_substitutable_symbols(
    char_flags: np.ndarray, is_alnum: np.ndarray, is_elongated: np.ndarray
) -> np.ndarray:
    """Flag symbols that precede a letter or digit, stand alone, or can end a word. The rest are punctuation."""
    is_symbol = char_flags & _SYMBOL != 0
    is_substitutable = (char_flags & _FINAL != 0) & ~is_elongated | is_symbol & ~_lag(
        is_alnum | is_symbol
    )
    starts, ends = find_true_runs(is_symbol)
    precedes_alnum = is_alnum[ends]
    is_substitutable[
        concat_ranges(starts[precedes_alnum], (ends - starts)[precedes_alnum])
    ] = True
    return is_substitutable


def _find_letter_spacing(char_flags: np.ndarray, is_isolated: np.ndarray) -> np.ndarray:
    """Flag the spaces and joiners within each sequence of three or more isolated characters."""
    positions = np.flatnonzero(is_isolated)
    gap_starts = positions[:-1] + 1
    gap_lengths = np.diff(positions) - 1
    gap_lengths *= gap_lengths <= _MAX_SPACING
    is_separator_gap = reduce_rows(
        np.logical_and,
        char_flags[concat_ranges(gap_starts, gap_lengths)] & (_JOINER | _SPACE) != 0,
        lengths_to_offsets(gap_lengths),
    )
    is_spacing = np.zeros(len(char_flags), bool)
    is_spacing[
        concat_ranges(
            gap_starts,
            gap_lengths
            * (is_separator_gap & (_lag(is_separator_gap) | _lead(is_separator_gap))),
        )
    ] = True
    return is_spacing


def _find_word_splits(
    codes: np.ndarray, is_letter: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Flag spaces that may have been inserted into a word, because the surrounding letters cost less when joined.

    Any space between letters could have a drop arc. This prunes them to the few that could be on the best path.
    """
    symbols = np.pad(_build_character_tables()[1].take(codes, mode="clip"), 3)
    spaces = np.flatnonzero((codes == ord(" ")) & _lag(is_letter) & _lead(is_letter))
    joined_states = np.zeros(len(spaces), np.int32)
    for step in range(3):
        symbol = symbols[spaces + step]
        joined_states = (joined_states * NUM_SYMBOLS + symbol) * (symbol != 0)
    cost_savings = model[joined_states * NUM_SYMBOLS].astype(np.int16)
    split_states = np.zeros_like(joined_states)
    for step in range(4, 7):
        symbol = symbols[spaces + step]
        joined_states = joined_states * NUM_SYMBOLS + symbol
        split_states = split_states * NUM_SYMBOLS + symbol
        cost_savings += model[split_states]
        cost_savings -= model[joined_states]
        joined_states = joined_states % _NUM_STATES * (symbol != 0)
        split_states = split_states * (symbol != 0)
    is_split = np.zeros(len(codes), bool)
    is_split[spaces[cost_savings > DROP_SPLIT_COST]] = True
    return is_split


def _build_lattice(codes: np.ndarray, model: np.ndarray) -> _Lattice:
    """Build the lattice of all words with more than one possible decoding, sorted by descending length."""
    flag_table, _, emissions = _build_character_tables()
    char_flags = flag_table.take(codes, mode="clip")
    is_letter = char_flags & _LETTER != 0
    is_alnum = char_flags & (_LETTER | _DIGIT) != 0
    is_repeat = codes == _lag(codes)
    is_third_in_run = is_repeat & _lag(is_repeat)
    is_elongated = is_third_in_run | _lead(is_third_in_run) | _lead(is_third_in_run, 2)
    is_word_char = is_alnum | _find_substitutable_symbols(
        char_flags, is_alnum, is_elongated
    )
    is_spacing = _find_letter_spacing(
        char_flags, is_word_char & ~_lag(is_alnum) & ~_lead(is_alnum)
    )
    is_split = _find_word_splits(codes, is_letter, model)
    in_word = (
        is_word_char
        | is_spacing
        | is_split
        | (char_flags & _JOINER != 0) & _lag(is_word_char) & _lead(is_word_char)
    )
    is_ambiguous = in_word & (is_repeat | ~is_letter)

    starts, ends = find_true_runs(in_word)
    # A non-ASCII letter can be substituted unless its entire word is in a non-Latin script.
    emission_counts = np.count_nonzero(emissions, axis=1)
    non_ascii_positions = np.flatnonzero(is_letter & (codes >= 0x80))
    in_latin_word = np.logical_or.reduceat(
        is_letter & (codes <= _MAX_LATIN_CODE_POINT), starts
    )[np.searchsorted(ends, non_ascii_positions, "right")]
    is_ambiguous[
        non_ascii_positions[
            in_latin_word
            & (emission_counts.take(codes[non_ascii_positions], mode="clip") > 1)
        ]
    ] = True
    candidates = np.searchsorted(ends, np.flatnonzero(is_ambiguous), "right")
    candidates = candidates[run_starts(candidates)]
    starts, lengths = starts[candidates], (ends - starts)[candidates]
    has_letter = np.logical_or.reduceat(
        is_letter[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[:-1]
    )
    segment_counts = -(-lengths // _MAX_SPAN) * has_letter
    word_indices = lengths_to_row_indices(segment_counts)
    segment_offsets = _MAX_SPAN * concat_ranges(0, segment_counts)
    starts = starts[word_indices] + segment_offsets
    lengths = np.minimum(lengths[word_indices] - segment_offsets, _MAX_SPAN)
    order = np.argsort(-lengths)
    positions = concat_ranges(starts[order], lengths[order])

    is_homoglyph = (is_word_char & ~is_letter)[positions]
    is_repeat = is_repeat[positions]
    is_spacing = is_spacing[positions]
    keep_costs = np.select(
        [is_spacing, is_homoglyph & ~is_repeat],
        [KEEP_SPACING_COST, KEEP_HOMOGLYPH_COST],
        0,
    )
    drop_costs = np.select(
        [
            is_spacing,
            is_split[positions],
            is_repeat & is_elongated[positions],
            is_repeat,
            is_homoglyph,
            is_letter[positions],
        ],
        [
            DROP_SPACING_COST,
            DROP_SPLIT_COST,
            DROP_ELONGATION_COST,
            DROP_DOUBLE_COST,
            DROP_HOMOGLYPH_COST,
            DROP_LETTER_COST,
        ],
        DROP_JOINER_COST,
    )
    num_alternatives = emission_counts.take(codes[positions], mode="clip")
    # No letter occurs three times in a row, so the third and later identical characters can only be kept or dropped.
    num_alternatives[is_third_in_run[positions]] = 1
    costs = np.stack(
        [
            keep_costs,
            drop_costs,
            np.where(is_homoglyph, REPLACE_HOMOGLYPH_COST, REPLACE_NON_LATIN_COST),
        ]
    )
    return _Lattice(
        lengths[order],
        positions,
        codes[positions],
        1 + num_alternatives * is_ambiguous[positions],
        costs,
    )


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost element in each group, ordered by group."""
    order = np.argsort(groups << 16 | costs, kind="stable")
    return order[run_starts(groups[order])]


def _viterbi(
    lattice: _Lattice,
    word_starts: np.ndarray,
    lengths: np.ndarray,
    model: np.ndarray,
    text: np.ndarray,
) -> None:
    """Decode the words at lattice offsets `word_starts` and write their best paths into `text` in place."""
    _, symbol_table, emissions = _build_character_tables()
    # Active paths, sorted by word: the word index, the state (last three symbols) and the accumulated cost.
    word_indices = np.arange(len(word_starts))
    states = np.zeros_like(word_indices)
    costs = np.zeros_like(word_indices)
    history = []
    for step in range(lengths[0]):
        fanout = lattice.arcs[word_starts[word_indices] + step]
        parents = lengths_to_row_indices(fanout)
        arcs = concat_ranges(0, fanout)
        word_indices = word_indices[parents]
        states = states[parents]
        char_indices = word_starts[word_indices] + step
        emitted = lattice.codes[char_indices]
        changed = np.flatnonzero(arcs)
        emitted[changed] = emissions[
            np.minimum(emitted[changed], _MAX_MAPPED_CODE_POINT), arcs[changed]
        ]
        symbols = symbol_table.take(emitted, mode="clip")
        is_emitted = emitted != _DROPPED_CODE_POINT
        ngrams = states * NUM_SYMBOLS + symbols
        costs = (
            costs[parents]
            + lattice.costs[np.minimum(arcs, 2), char_indices]
            + model[ngrams] * is_emitted
        )
        states = np.where(is_emitted, ngrams % _NUM_STATES * (symbols != 0), states)

        survivors = _argmin_by_group(word_indices * _NUM_STATES + states, costs)
        # Words are sorted by descending length, so those that end at this step come last.
        num_active = np.searchsorted(
            word_indices[survivors], np.count_nonzero(lengths > step + 1)
        )
        finished = survivors[num_active:]
        survivors = survivors[:num_active]
        best_finished = finished[
            _argmin_by_group(
                word_indices[finished],
                costs[finished] + model[states[finished] * NUM_SYMBOLS],
            )
        ]
        history.append((char_indices, emitted, parents, survivors, best_finished))
        word_indices = word_indices[survivors]
        states = states[survivors]
        costs = costs[survivors]

    backpointers = np.zeros(0, np.int64)
    for char_indices, emitted, parents, survivors, best_finished in reversed(history):
        best_paths = np.concatenate([survivors[backpointers], best_finished])
        text[lattice.places[char_indices[best_paths]]] = emitted[best_paths]
        backpointers = parents[best_paths]


def _deobfuscate_in_place(codes: np.ndarray, model: np.ndarray) -> None:
    lattice = _build_lattice(np.append(codes, np.uint32(ord("\n"))), model)
    word_starts = lengths_to_offsets(lattice.lengths)[:-1]
    # Consecutive ambiguous characters multiply the active paths, so such words are decoded in smaller batches.
    for start, end in chunk_by_weight(
        np.add.reduceat(lattice.arcs**3, word_starts), _PATHS_PER_BATCH
    ):
        _viterbi(
            lattice, word_starts[start:end], lattice.lengths[start:end], model, codes
        )


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely deobfuscated form of each text, lowercased. Nulls are treated as empty."""
    codes, offsets = _to_code_points(texts)
    restored = codes.copy()
    # Decode very long input in chunks, splitting at a nearby newline or, failing that, a space.
    split_points = [
        target + codes[target : target + 4096].argmin()
        for target in range(_CHUNK_SIZE, len(codes), _CHUNK_SIZE)
    ]
    for chunk in np.split(restored, split_points):
        _deobfuscate_in_place(chunk, model)
    is_emitted = restored != _DROPPED_CODE_POINT
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_emitted), offsets)
    joined = restored[is_emitted].tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start : end - 1] for start, end in pairwise(offsets.tolist())],
        pa.string(),
    )
