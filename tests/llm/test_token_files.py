"""Test that directly addressable codes and token files round-trip exactly, for full reads and random access."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import queries
from fleetvitals.llm.addressable_codes import (
    CHUNK_WIDTHS,
    AddressableCodes,
    BufferReader,
    encode,
)
from fleetvitals.llm.token_files import (
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    table,
)

BOUNDARY_COUNTS = [0, 1, 63, 64, 65, 256, 257, 1024, 3001]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(BOUNDARY_COUNTS),
    st.integers(0, 32),
    st.integers(0, 999),
    st.booleans(),
)
def test_codes_round_trip_by_index_and_range(count, bits, seed, use_narrow_chunks):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(1 << bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    codes = AddressableCodes(
        BufferReader(
            encode(values, (1, 2, 1, 4, 8, 8, 8) if use_narrow_chunks else CHUNK_WIDTHS)
        )
    )
    indices, (start, end) = rng.permutation(count), sorted(
        rng.integers(count + 1, size=2)
    )
    assert len(codes) == count
    assert codes.at(indices).tolist() == values[indices].tolist()
    assert codes.between(start, end).tolist() == values[start:end].tolist()
    assert codes.between(0, count).tolist() == values.tolist()


def test_encodes_small_values_compactly_and_rejects_overflow():
    values = np.append(np.arange(10_000) % 256, 1 << 31).astype(np.uint32)
    assert len(encode(values)) < 1.2 * len(values)
    with pytest.raises(ValueError, match="16 bits"):
        encode(values, (8, 8))


def test_token_files_round_trip_in_order_and_support_random_access(
    spark, tmp_path, vocabulary_file, token_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 120_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [(i * 37 % 101 - 50, text) for i, text in enumerate(texts)] + [
        (200, "b"),
        (200, "a"),
        (200, "a"),
    ]
    output_dir = str(tmp_path / "token files")
    documents_df = make_documents_df(spark, [*rows, (None, "no id")])
    manifest = collect_records(
        write_token_files(
            documents_df, output_dir, vocabulary_file, 2, shard_tokens=100
        )
    )
    assert len(manifest) > 1

    expected = [(doc_id, [*token_ids(text), 2]) for doc_id, text in sorted(rows)]
    expected_starts = accumulate((len(ids) for _, ids in expected[:-1]), initial=0)
    actual = sorted(
        collect_records(read_token_files(spark, output_dir)),
        key=lambda row: row["start"],
    )
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == expected
    assert [row["start"] for row in actual] == list(expected_starts)

    token_stream = [(token, doc_id) for doc_id, ids in expected for token in ids]
    valid_positions = sorted(
        [
            0,
            0,
            *range(1, len(token_stream), 97),
            *(shard["start"] + shard["n_tokens"] - 1 for shard in manifest),
        ]
    )
    positions_df = spark.createDataFrame(
        [(position,) for position in (*valid_positions, None, -1, len(token_stream))],
        "position long",
    )
    assert sorted(map(tuple, lookup_tokens(positions_df, output_dir).collect())) == [
        (position, *token_stream[position]) for position in valid_positions
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output_dir, vocabulary_file, 2)


def test_sample_corpus_checksums_match_reference_encoding(
    spark, small_corpus, token_ids
):
    expected, start = [], 0
    for row in sorted(table(small_corpus, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_export(spark, small_corpus).collect()))
        == expected
    )


def test_empty_input_produces_empty_manifest(spark, tmp_path, vocabulary_file):
    assert write_token_files(
        make_documents_df(spark, []), str(tmp_path), vocabulary_file, 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
