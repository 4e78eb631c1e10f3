"""Tests for word splitting, hashing, tokenization and task helpers against plain Python references."""

import re
from collections import Counter
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from fleetvitals.llm.common import corpus, tokenizing
from fleetvitals.llm.common.corpus import (
    sample_labelled_documents,
    deduplicate_by_id,
    read_table,
    split_by_bloom_filter,
    anti_join_ids,
)
from fleetvitals.llm.common.tasks import (
    NARROW_BATCH_ROWS,
    ROW_BITS,
    map_batches,
    narrow_batches,
    slice_batches_by_bytes,
    rebatch_by_group,
    workspace,
)
from fleetvitals.llm.common.tiles import pairwise_intersection_sizes, union_pairs
from fleetvitals.llm.common.words import (
    split_normalized_words,
    count_words,
    hash_to_counter_index,
    lower_words,
    split_on_whitespace,
)
from fleetvitals.sources import files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    brute_force_components,
    generate_text,
    collect_records,
    make_shingles,
)
from tests.support import plan_of

examples = settings(deadline=None, database=None, derandomize=True)
nullable_text = (
    st.none() | st.text("ab\0é漢 \t\n\r.", max_size=40) | st.text(max_size=20)
)
text_lists = st.lists(nullable_text, min_size=1, max_size=8)
WORD_PARTS = [
    *"aZÉßÿЖяİΣ漢1.,'<=_   \n\0\xa0\u0301\u0338",
    "Word",
    "'s",
    "'LL",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def array(texts):
    return pa.array(texts, pa.string())


def hashes_match_values(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@examples
@given(text_lists)
def test_splits_on_ascii_whitespace_without_hash_collisions(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = split_on_whitespace(array(["before", *texts])[1:])
    flat_words = [word.decode() for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(flat_words))).to_pylist() == flat_words
    assert hashes_match_values(words.hashes.tolist(), flat_words)


def test_long_word_hash_depends_on_every_byte_and_position():
    words = [
        "a" * 40,
        *("a" * position + "b" + "a" * (39 - position) for position in range(40)),
        "a" * 41,
    ]
    assert len(
        set(split_on_whitespace(array([" ".join(words)])).hashes.tolist())
    ) == len(words)


@examples
@given(st.lists(st.text("ab ", max_size=30), min_size=1, max_size=6), st.integers(1, 5))
def test_ngrams_do_not_cross_text_boundaries(texts, n):
    hashes, counts = lower_words(array(texts)).ngrams(n)
    actual = [set(part.tolist()) for part in np.split(hashes, np.cumsum(counts))[:-1]]
    expected = [make_shingles(text, n) for text in texts]
    assert [[len(a & b) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(array(["“Déjà-VU”, it’s №1… ¿qué? 漢字。end"]))
    strings = words.strings(np.arange(len(words.starts))).to_pylist()
    assert strings == ["déjà", "vu", "it", "s", "№1", "qué", "漢字", "end"]


def encode_texts(encoder, texts):
    ids, counts = encoder.encode(array(texts))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@pytest.fixture(scope="module")
def encoder(vocabulary_file):
    return tokenizing.TextEncoder(Tokenizer.from_file(vocabulary_file).to_str(), 7)


@examples
@given(texts=text_lists)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encode_texts(encoder, [*texts, *EDGE_CASE_TEXTS[:-1]]) == [
        [*token_ids(text), 7] for text in [*texts, *EDGE_CASE_TEXTS[:-1]]
    ]


@examples
@given(
    texts=st.lists(
        st.lists(st.sampled_from(WORD_PARTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_stem_cache_preserves_token_ids_of_words_sharing_a_stem(
    encoder, token_ids, texts
):
    assert isinstance(encoder._cache, tokenizing._StemCache)
    assert encode_texts(encoder, texts) == [[*token_ids(text), 7] for text in texts]


def test_case_sensitive_tokenizer_does_not_share_stems(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    text = "Word, word. WORD"
    tokenizer.normalizer = NFC()
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    assert encode_texts(tokenizing.TextEncoder(tokenizer.to_str(), 7), [text]) == [
        expected
    ]


def test_word_cache_overflow_preserves_token_ids(encoder, token_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 16)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 600)
    small_cache_encoder = tokenizing.TextEncoder(encoder.definition, 7)
    for text in (generate_text(seed, 30 * seed) for seed in range(12)):
        assert encode_texts(small_cache_encoder, [text]) == [[*token_ids(text), 7]]


def test_cache_share_limits_memory_and_preserves_token_ids(encoder, token_ids):
    small_cache_encoder = tokenizing.TextEncoder(
        encoder.definition, 7, cache_share=1e-5
    )
    assert (
        small_cache_encoder._cache.slots.nbytes + 4 * small_cache_encoder._cache.room
        <= 1e-5 * (128 << 20)
    )
    for text in (
        *(generate_text(seed, 30 * seed) for seed in range(12)),
        *EDGE_CASE_TEXTS,
    ):
        assert encode_texts(small_cache_encoder, [text]) == [[*token_ids(text), 7]]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(tokenizing.tokenizer_path("byte_bpe_50k.json"))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(tokenizing.TextEncoder(tokenizer.to_str(), 7), EDGE_CASE_TEXTS)
        == expected
    )


@examples
@given(st.lists(st.lists(st.integers(-3, 12), max_size=10), min_size=1, max_size=8))
def test_intersection_sizes_count_distinct_shared_values(rows):
    values = np.array(sum(rows, []), np.int64)
    lengths = np.array(list(map(len, rows)))
    assert pairwise_intersection_sizes(values, lengths).tolist() == [
        [len(set(a) & set(b)) for b in rows] for a in rows
    ]


@examples
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_pairs_uses_min_index_as_component_root(pairs):
    roots = np.arange(20)
    edges = np.array(pairs, np.int64).reshape(-1, 2).T
    union_pairs(roots, *edges[:, :5])
    union_pairs(roots, *edges[:, 5:])
    expected = brute_force_components(
        range(20), lambda a, b: (a, b) in pairs or (b, a) in pairs
    )
    assert roots.tolist() == [min_id for _, min_id in expected.values()]


def test_slicing_limits_row_count_and_rebatching_never_splits_groups():
    slices = list(
        slice_batches_by_bytes(
            iter([pa.record_batch({"text": array([None] * 20_000)})])
        )
    )
    assert sum(map(len, slices)) == 20_000 and max(map(len, slices)) <= 1 << ROW_BITS
    batches = (
        pa.record_batch({"key": keys})
        for keys in ([1, 2, 2], [2, 2], [2, 3, 4, 5, 5], [6])
    )
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)
    ] == [[1, *[2] * 5], [3, 4], [5, 5], [6]]


def test_word_counts_cover_all_partitions(spark):
    texts = [generate_text(seed, 200, 50) for seed in range(9)]
    counts = count_words(
        make_documents_df(spark, list(enumerate([*texts, None]))), lower_words, 1 << 16
    )
    expected = Counter(re.findall(r"\w+", " ".join(texts)))
    assert counts[
        hash_to_counter_index(lower_words(array(list(expected))).hashes, 1 << 16)
    ].tolist() == list(expected.values())


def test_deduplicate_by_id_drops_null_ids_and_keeps_min_text(spark):
    df = make_documents_df(
        spark, [(1, "b"), (1, None), (1, "a"), (None, "c"), (2, None), (2, None)]
    )
    deduplicated_df = deduplicate_by_id(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(
        (row["doc_id"], row["text"], row["rank"])
        for row in collect_records(deduplicated_df)
    ) == [
        (1, "a", "extra"),
        (2, None, "extra"),
    ]


def test_bloom_filter_has_few_false_positives_and_saturation_does_not_change_results(
    spark, monkeypatch
):
    df = make_documents_df(
        spark, [(doc_id, "text") for doc_id in (*range(500), None)]
    ).withColumnRenamed("id", "word")
    ids_df = spark.range(0, 500, 5).toDF("doc_id")
    assert [split_df.count() for split_df in split_by_bloom_filter(df, ids_df)] == [
        100,
        401,
    ]
    monkeypatch.setattr(corpus, "_SIEVE_WORDS", 2)
    assert collect_by_id(anti_join_ids(df, ids_df)).keys() == {
        None,
        *(doc_id for doc_id in range(500) if doc_id % 5),
    }


def test_anti_join_with_few_ids_uses_one_scan_one_broadcast_and_no_shuffle(spark):
    df = spark.range(6).selectExpr("'text' AS text", "nullif(id, 5) AS doc_id")
    remaining_df = anti_join_ids(
        df, make_documents_df(spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")])
    )
    assert remaining_df.columns == df.columns
    assert re.findall(r"\) (Range|\w*Exchange)\b", plan_of(remaining_df)) == [
        "Range",
        "BroadcastExchange",
    ]
    assert collect_by_id(remaining_df).keys() == {0, 2, 4, None}


def test_labelled_sample_respects_limit_and_excludes_null_or_unmatched_labels(spark):
    labels_df = spark.createDataFrame(
        [(n, None if n % 2 else 1) for n in range(200)], "doc_id long, toxic int"
    )
    sample = collect_records(
        sample_labelled_documents(
            make_documents_df(spark, [(n, "text") for n in range(30)]),
            labels_df,
            "toxic",
            10,
        )
    )
    assert len(sample) == 10 and all(
        row["doc_id"] % 2 == 0 and row["label"] for row in sample
    )


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as store:
        paths = store(spark.range(3)).inputFiles()
        assert paths and all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)


def test_narrow_batches_limits_row_count_and_restores_conf_on_error(spark):
    df = spark.range(NARROW_BATCH_ROWS + 5, numPartitions=1)
    sizes_df = map_batches(
        df, lambda batches: [{"size": list(map(len, batches))}], "size int"
    )
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), narrow_batches(spark):
        assert [row["size"] for row in collect_records(sizes_df)] == [
            NARROW_BATCH_ROWS,
            5,
        ]
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_read_table_matches_columns_case_insensitively_and_requires_text_column(
    spark, tmp_path
):
    spark.createDataFrame(
        [(1, "kept", 2)], "DOC_ID long, Text string, Extra int"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    row = read_table(spark, str(tmp_path), "documents").first()
    assert (row.doc_id, row.text, row.Extra, row.lang) == (1, "kept", 2, None)
    spark.range(1).toDF("item_id").write.parquet(f"{tmp_path}/benchmark.parquet")
    with pytest.raises(ValueError, match="text"):
        read_table(spark, str(tmp_path), "benchmark")


@pytest.mark.parametrize("block", [narrow_batches, workspace])
def test_overlapping_contexts_restore_conf_only_after_last_exit(spark, block):
    original_conf = spark.conf.getAll
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(block(spark))
        second.enter_context(block(spark))
        active_conf = spark.conf.getAll
        first.close()
        assert spark.conf.getAll == active_conf != original_conf
    assert spark.conf.getAll == original_conf
