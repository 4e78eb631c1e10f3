"""Test cross-tokenizer alignment against a reference that encodes whole texts and scans token end offsets."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fleetvitals.llm import queries, token_alignment
from fleetvitals.llm.common.tokenizing import tokenizer_path
from fleetvitals.llm.common.words import Words
from fleetvitals.llm.token_groups import TokenAligner, compute_group_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    min_text_per_id,
    generate_text,
    collect_records,
    table,
)

# Synthetic texts with whitespace the tokenizers handle differently, and a character tokenizer B cannot round-trip.
WHITESPACE_TEXTS = [
    " ",
    "  a",
    "a ",
    "a  ",
    "a \n b\n\n",
    "a  b 　 c\u0085 d",
    "<s> </s><unk> <0x41>",
    "a ▁b",
]


@pytest.fixture(scope="module")
def vocabularies():
    return [tokenizer_path(name) for name in queries.ALIGNED_VOCABULARIES]


@pytest.fixture(scope="module")
def aligner(vocabularies):
    return TokenAligner(*vocabularies)


@pytest.fixture(scope="module")
def plain_groups(vocabularies):
    tokenizer_a = Tokenizer.from_file(vocabularies[0])
    tokenizer_b = SentencePieceProcessor(model_file=vocabularies[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        if not text:
            return []
        a_encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        if b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        # A byte-level token has one character per byte.
        end_offsets = list(accumulate(map(len, a_encoding.tokens))), list(
            accumulate(len(get_piece_bytes(i)) for i in b_ids)
        )
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups = defaultdict(lambda: ([], []))
        for side, ids in enumerate((a_encoding.ids, b_ids)):
            group_index = 0
            for token_id, end in zip(ids, end_offsets[side], strict=True):
                groups[group_index][side].append(token_id)
                group_index += end in shared_boundaries
        return list(groups.values())

    return compute_groups


def reference_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        for a_id, a_count in Counter(a_ids).items():
            links.update(
                {
                    (a_id, b_id): a_count * b_count
                    for b_id, b_count in Counter(b_ids).items()
                }
            )
    return links


def reference_report(groups_by_id):
    links_by_id = {
        doc_id: reference_links(groups) for doc_id, groups in groups_by_id.items()
    }
    doc_counts = Counter(pair for links in links_by_id.values() for pair in links)
    max_doc_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_doc_counts[a_id] = max(max_doc_counts[a_id], count)

    def build_row(doc_id, groups):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return {
            "doc_id": doc_id,
            "n_a": sum(len(group[0]) for group in groups),
            "n_b": sum(len(group[1]) for group in groups),
            "n_groups": len(groups),
            "n_links": sum(len(a_ids) * len(b_ids) for a_ids, b_ids in groups),
            "n_best": sum(
                occurrences
                for pair, occurrences in links_by_id[doc_id].items()
                if doc_counts[pair] == max_doc_counts[pair[0]]
            ),
            "count_sum": sum(
                occurrences * doc_counts[pair]
                for pair, occurrences in links_by_id[doc_id].items()
            ),
            "groups_sha256": sha256(serialized.encode()).hexdigest() if groups else "",
        }

    return {
        doc_id: build_row(doc_id, groups) for doc_id, groups in groups_by_id.items()
    }


def flatten_groups(groups):
    return [
        2 * token_id + side
        for group in groups
        for side in (0, 1)
        for token_id in group[side]
    ]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_pointer_jumping_labels_each_token_with_its_group_end(a_offsets, b_offsets):
    a_ends = sorted(a_offsets | {61})
    b_ends = sorted(b_offsets | {61})
    shared_boundaries = set(a_ends) & set(b_ends)
    expected = [
        a_ends.index(min(boundary for boundary in shared_boundaries if boundary >= end))
        for end in a_ends + b_ends
    ]
    assert compute_group_labels(np.array(a_ends), np.array(b_ends)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r\x00  ▁'s.1aZé漢🙂", max_size=14) | st.text(max_size=8),
        min_size=1,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(aligner, plain_groups, texts):
    tokens, counts = aligner.align(pa.array(texts))
    expected = [flatten_groups(plain_groups(text)) for text in texts]
    assert (tokens.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_handles_word_hash_collisions(vocabularies, plain_groups, monkeypatch):
    aligner = TokenAligner(*vocabularies)
    texts = ["first text", "a quite different one", "first"]
    assert aligner._cache
    monkeypatch.setattr(
        Words,
        "hashes",
        property(lambda words: np.full(len(words.starts), 7, np.uint64)),
    )
    assert aligner.align(pa.array(texts))[0].tolist() == sum(
        (flatten_groups(plain_groups(text)) for text in texts), []
    )


def test_supports_large_vocabulary_with_tokens_spanning_spaces(
    spark, vocabularies, tmp_path
):
    vocab = {
        byte: token_id for token_id, byte in enumerate(sorted(ByteLevel.alphabet()))
    } | {"aĠ": 70_000}
    tokenizer = Tokenizer(BPE(vocab, [("a", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.save(path := str(tmp_path / "across.json"))
    alignments_df = token_alignment.align_tokens(
        make_documents_df(spark, [(1, "a b")]), path, vocabularies[0]
    )
    [group] = collect_records(token_alignment.explode_token_groups(alignments_df))
    assert (
        group["a_ids"] == [vocab["Ġ"], 70_000, vocab["b"]] and len(group["b_ids"]) == 2
    )


def test_query_matches_reference(spark, small_corpus, plain_groups):
    groups_by_id = {
        row["doc_id"]: plain_groups(row["text"])
        for row in table(small_corpus, "documents")
    }
    assert collect_by_id(
        queries.tokenizer_alignment(spark, small_corpus)
    ) == reference_report(groups_by_id)


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 10**6])
def test_edge_case_rows_match_reference_at_any_broadcast_limit(
    spark, vocabularies, plain_groups, broadcast_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_TEXTS,
        generate_text(1, 40_000),
        *[generate_text(2, 30)] * 5,
        "ab" * 3000,
        "=" * 5000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "a repeated id"),
        (3, "a repeated id"),
    ]
    groups_by_id = {
        doc_id: plain_groups(text) for doc_id, text in min_text_per_id(rows).items()
    }
    alignments_df = token_alignment.align_tokens(
        make_documents_df(spark, rows), *vocabularies
    )
    scores_df = token_alignment.score_links(
        alignments_df, token_alignment.count_links(alignments_df), broadcast_pairs
    )
    result_df = alignments_df.drop("ids", "sides").join(scores_df, "doc_id")
    assert collect_by_id(
        result_df.join(token_alignment.compute_group_digests(alignments_df), "doc_id")
    ) == reference_report(groups_by_id)
    exploded_rows = sorted(
        tuple(row.values())
        for row in collect_records(token_alignment.explode_token_groups(alignments_df))
    )
    assert exploded_rows == [
        (doc_id, position, *group)
        for doc_id in groups_by_id
        for position, group in enumerate(groups_by_id[doc_id])
    ]


def test_counts_billions_of_links_without_materializing_them(spark):
    tokens_per_side = 200_000
    ids = (
        np.concatenate(
            [
                np.resize([5, 6], tokens_per_side),
                np.resize([7, 8, 9, 9], tokens_per_side),
            ]
        )
        .astype("<u2")
        .tobytes()
    )
    row = (
        1,
        tokens_per_side,
        tokens_per_side,
        1,
        ids,
        np.packbits(np.arange(2 * tokens_per_side) >= tokens_per_side).tobytes(),
    )
    schema = "doc_id long, n_a long, n_b long, n_groups long, ids binary, sides binary"
    alignments_df = spark.createDataFrame([row], schema)
    counts_df = token_alignment.count_links(alignments_df)
    assert counts_df.count() == 6
    assert token_alignment.score_links(alignments_df, counts_df).first() == (
        1,
        tokens_per_side**2,
        tokens_per_side**2,
        tokens_per_side**2,
    )


def test_links_missing_from_reference_corpus_score_zero(spark, vocabularies):
    reference_df, new_df = (
        token_alignment.align_tokens(
            make_documents_df(spark, [(1, text)]), *vocabularies
        )
        for text in ("the", "the end")
    )
    assert token_alignment.score_links(
        new_df, token_alignment.count_links(reference_df)
    ).first() == (1, 2, 1, 1)


def test_empty_input_returns_no_rows(spark, vocabularies):
    alignments_df = token_alignment.align_tokens(
        make_documents_df(spark, []), *vocabularies
    )
    assert (
        token_alignment.score_links(
            alignments_df, token_alignment.count_links(alignments_df)
        ).count()
        == 0
    )


def test_rejects_unsupported_vocabulary_format(spark, vocabularies):
    with pytest.raises(ValueError, match="ranks.txt"):
        token_alignment.align_tokens(
            make_documents_df(spark, []), vocabularies[0], "ranks.txt"
        )
