"""Tests for sequence packing: the plan matches piece-by-piece placement, and all token IDs round-trip exactly."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import queries
from fleetvitals.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    plan_patterns,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    table,
    add_colliding_columns,
)


def validate_and_collect_sequences(pieces, capacity):
    """Return each sequence's pieces in offset order, asserting that they are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [
            piece["offset"] for piece in sequence
        ] == offsets and total_length <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_shortest_pack_first_reference(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        pack_lengths.append(
            length
            + (
                pack_lengths.pop(0)
                if pack_lengths and pack_lengths[0] + length <= 24
                else 0
            )
        )
    patterns = plan_patterns(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * 24
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(pack_lengths)


def test_every_token_is_packed_exactly_once(spark, vocabulary_file, token_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        "the " * 63,
        "the " * 64,
        *(generate_text(seed, seed % 40) for seed in range(150)),
    ]
    rows = [*enumerate(texts), *[(7, "a repeated row")] * 100, (None, "no id")]
    packed_df = pack_pieces(
        add_colliding_columns(
            tokenize_and_chunk(make_documents_df(spark, rows), vocabulary_file, 1, 64)
        ),
        64,
    )
    pieces = collect_records(packed_df)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 1], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter(
            (row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
            for row in pieces
        )
        == expected
    )
    assert {row["rank"] for row in pieces} == {"extra"}

    sequences = validate_and_collect_sequences(pieces, 64)
    assembled = collect_records(assemble_sequences(packed_df, pad_id=9, capacity=64))
    assert len(assembled) == len(sequences)
    for row in assembled:
        unpadded_ids = b"".join(piece["ids"] for piece in sequences[row["sequence_id"]])
        assert row["ids"].startswith(unpadded_ids)
        assert row["doc_ids"] == [
            piece["doc_id"] for piece in sequences[row["sequence_id"]]
        ]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(length, 0, 7, length, b"abcd" * length) for length in (3, 4, 8)]
    packed_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    padded = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df, pad_id=9, capacity=8))
    }
    assert padded == {
        3: b"abcd" * 3 + b"\x09\0\0\0" * 5,
        4: b"abcd" * 4,
        8: b"abcd" * 8,
    }


def test_sample_corpus_has_low_padding_overhead(spark, small_corpus, token_ids):
    pieces = collect_records(queries.sequence_packing(spark, small_corpus))
    ids_by_doc = {
        row["doc_id"]: np.array([*token_ids(row["text"]), 1], "<u4")
        for row in table(small_corpus, "documents")
    }
    assert all(
        row["ids_crc32"]
        == zlib.crc32(ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )
    num_tokens = sum(row["length"] for row in pieces)
    assert num_tokens == sum(
        map(len, ids_by_doc.values())
    ) and num_tokens >= 0.97 * 2048 * len(validate_and_collect_sequences(pieces, 2048))


def test_empty_input_returns_no_pieces_and_invalid_lengths_are_rejected(
    spark, vocabulary_file
):
    assert pack_pieces(
        tokenize_and_chunk(make_documents_df(spark, []), vocabulary_file, 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, start long, length long"
            ),
            8,
        )
