"""Test best-fit packing against a reference implementation, exhaustive search and direct tokenization."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import best_fit, packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    table,
    add_colliding_columns,
)

packing_cases = st.integers(1, 30).flatmap(
    lambda capacity: st.tuples(
        st.just(capacity), st.lists(st.integers(1, capacity), max_size=9)
    )
)


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def optimal_sequence_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        candidates = (
            (*loads[:i], load + length, *loads[i + 1 :])
            for loads in packings
            for i, load in enumerate((*loads, 0))
        )
        packings = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, packings))


def compute_lower_bound(lengths, capacity):
    return best_fit.lower_bound(
        np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    )


def validate_and_count_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    loads = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == loads[piece["sequence_id"]]
        loads[piece["sequence_id"]] += piece["length"]
    assert max(loads.values(), default=0) <= capacity
    return len(loads)


def make_pieces_df(spark, lengths, ids=None):
    rows = [
        (doc_id, 0, length)
        for doc_id, length in zip(ids or range(len(lengths)), lengths, strict=True)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, start bigint, length bigint")


@given(packing_cases)
def test_best_fit_decreasing_matches_reference(case):
    capacity = case[0]
    lengths = np.array(sorted(case[1], reverse=True), np.int64)
    loads = np.bincount(best_fit.best_fit_decreasing(lengths, capacity), lengths)
    assert sorted(loads) == reference_best_fit(lengths, capacity)


@settings(deadline=None, max_examples=500)
@given(packing_cases)
def test_lower_bound_is_between_volume_bound_and_optimum(case):
    capacity, lengths = case
    assert (
        -(-sum(lengths) // capacity)
        <= compute_lower_bound(lengths, capacity)
        <= optimal_sequence_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([70] * 6 + [31] * 6, 8)],
)
def test_lower_bound_accounts_for_unavoidable_padding(lengths, sequences):
    assert (
        compute_lower_bound(lengths, 100)
        == sequences
        == len(reference_best_fit(lengths, 100))
    )


def test_exchanges_reduce_sequence_count_regardless_of_input_partitioning(spark):
    rng = random.Random(1)
    lengths = [rng.randint(20, 700) for _ in range(3000)]
    pieces = make_pieces_df(spark, lengths)
    baseline = best_fit.pack_best_fit(
        pieces, 1000, partition_pieces=100, max_exchanges=0
    )
    packed, repartitioned = (
        best_fit.pack_best_fit(pieces.repartition(n), 1000, 100, max_exchanges=3)
        for n in (1, 5)
    )
    placements = collect_records(packed.pieces.orderBy("doc_id"))
    assert [piece["length"] for piece in placements] == lengths
    assert placements == collect_records(repartitioned.pieces.orderBy("doc_id"))
    assert (
        compute_lower_bound(lengths, 1000)
        == packed.lower_bound
        <= packed.sequences
        < baseline.sequences
    )
    assert validate_and_count_sequences(placements, 1000) == packed.sequences
    assert (
        validate_and_count_sequences(collect_records(baseline.pieces), 1000)
        == baseline.sequences
    )
    certificates = collect_records(packed.certificates)
    assert all(row["lower_bound"] <= row["sequences"] for row in certificates)
    assert {row["certified"] for row in certificates} == {True, False} and max(
        r["exchange"] for r in certificates
    ) > 0


def test_certified_partitions_exchange_only_their_remainders(spark):
    packed = best_fit.pack_best_fit(
        make_pieces_df(spark, [30] * 900), 100, partition_pieces=50
    )
    certificates = collect_records(packed.certificates)
    assert all(row["certified"] for row in certificates)
    assert sum(row["pieces"] for row in certificates if row["exchange"] == 1) <= 3 * 18
    assert (
        validate_and_count_sequences(collect_records(packed.pieces), 100)
        == packed.lower_bound
        == 300
    )


def test_duplicate_ids_do_not_skew_partitions(spark):
    packed = best_fit.pack_best_fit(
        make_pieces_df(spark, [7] * 1200, [None, 5] * 600), 70, partition_pieces=100
    )
    assert max(row["pieces"] for row in collect_records(packed.certificates)) < 200
    assert validate_and_count_sequences(collect_records(packed.pieces), 70) == 120


def test_packs_all_edge_case_rows(spark, vocabulary_file, token_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)]),
        (None, "no id"),
        (3, "one"),
        (3, "another"),
    ]
    pieces = add_colliding_columns(
        packing.tokenize_and_chunk(
            make_documents_df(spark, rows), vocabulary_file, 1, 64
        )
    )
    placements = collect_records(
        best_fit.pack_best_fit(pieces.withColumnRenamed("hex", "offset"), 64).pieces
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 1], "<u4")
        expected.update(
            (doc_id, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter((piece["doc_id"], piece["start"], piece["ids"]) for piece in placements)
        == expected
    )
    assert validate_and_count_sequences(placements, 64) and {
        piece["row"] for piece in placements
    } == {"extra"}


def test_documents_round_trip_through_packing_with_exchanges(
    spark, vocabulary_file, token_ids
):
    texts = {doc_id: generate_text(doc_id, doc_id % 19) for doc_id in range(300)}
    pieces = packing.tokenize_and_chunk(
        make_documents_df(spark, list(texts.items())), vocabulary_file, 1, 100
    )
    packed = best_fit.pack_best_fit(pieces, 100, partition_pieces=40)
    sequences = collect_records(packing.assemble_sequences(packed.pieces, 0, 100))
    actual = []
    for sequence in sequences:
        *parts, padding = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])
        )
        actual += zip(sequence["doc_ids"], map(list, parts), strict=True)
        assert not padding.any()
    assert sorted(actual) == [
        (doc_id, [*token_ids(text), 1]) for doc_id, text in texts.items()
    ]
    assert (
        len(sequences) == packed.sequences
        and not packed.certificates.filter("exchange > 0").isEmpty()
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    packed = best_fit.pack_best_fit(make_pieces_df(spark, []))
    assert (
        packed.pieces.count(),
        packed.certificates.count(),
        packed.sequences,
        packed.lower_bound,
    ) == (0, 0, 0, 0)
    with pytest.raises(ValueError, match="3 pieces"):
        best_fit.pack_best_fit(make_pieces_df(spark, [0, 5, 11, None]), 10)


def test_query_packs_every_token_once_and_is_no_worse_than_reference(
    spark, medium_corpus, token_ids
):
    expected = set()
    for row in table(medium_corpus, "documents"):
        ids = np.array([*token_ids(row["text"]), 1], "<u4")
        for index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.add(
                (row["doc_id"], index, 4096 * index, len(piece), zlib.crc32(piece))
            )
    placements = collect_records(queries.best_fit_packing(spark, medium_corpus))
    assert sorted(tuple(piece.values())[:5] for piece in placements) == sorted(expected)
    assert validate_and_count_sequences(placements, 4096) <= len(
        reference_best_fit([piece[3] for piece in expected], 4096)
    )
