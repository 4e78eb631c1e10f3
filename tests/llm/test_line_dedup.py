"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from fleetvitals.llm import line_dedup, queries
from fleetvitals.llm.line_dedup import deduplicate_lines
from fleetvitals.specifications import load_specification
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    min_text_per_id,
    generate_text,
    meets_jaccard_threshold,
)
from tests.support import assert_matches_sql


def brute_force_line_dedup(texts, threshold):
    seen_word_sets, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = frozenset(line.lower().encode().split())
            if not any(
                meets_jaccard_threshold(words, other, threshold)
                for other in seen_word_sets
                if 3 * len(words & other) > len(words)
            ):
                kept_lines.append(line)
            seen_word_sets.add(words)
        result[doc_id] = (
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


def outcome(rows):
    return {
        doc_id: (row["text"], row["n_lines"], row["n_removed"])
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize(
    ("fraction", "counters"), [(Fraction(4, 5), 1 << 12), (Fraction(1, 2), 4)]
)
def test_removes_exactly_the_later_duplicates_with_groups_split_into_blocks(
    spark, fraction, counters
):
    rng = random.Random(1)
    base_line = generate_text(1, 30)
    long_line = generate_text(2, 30_000, 10**6)
    lines = [
        # A small vocabulary produces many pairs at or near the threshold, and long posting lists.
        *(generate_text(seed, rng.randint(1, 14), 12) for seed in range(400)),
        *(apply_random_edits(base_line, seed % 7, seed) for seed in range(150)),
        *["", "  ", "Same old  FOOTER\r", "footer same old"] * 20,
        *(
            long_line,
            apply_random_edits(long_line, 200, 1),
            apply_random_edits(long_line, 20_000, 2),
        ),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS * 2], -3),
        (5, texts[8]),
        (6, "another text"),
        (None, base_line),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = deduplicate_lines(
        documents_df, float(fraction), counters, block_lines=4
    )
    actual = collect_by_id(deduplicated_df)
    assert outcome(actual) == brute_force_line_dedup(min_text_per_id(rows), fraction)
    assert deduplicated_df.columns == [*documents_df.columns, "n_lines", "n_removed"]
    assert {row[name] for row in actual.values() for name in COLLIDING_COLUMNS} == {
        "extra"
    }


def test_sample_corpus_matches_sql_specification(spark, medium_corpus):
    deduplicated_df = queries.deduplicated_lines(spark, medium_corpus)
    assert_matches_sql(
        deduplicated_df, medium_corpus, load_specification("deduplicated_lines")
    )


def test_deduplicates_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def spy_tiled(*args, tiled=line_dedup.tiled):
        tiled_row_counts.append(tiled(*args).count())
        return tiled(*args)

    tiled_row_counts, num_copies = [], 20_000
    monkeypatch.setattr(line_dedup, "tiled", spy_tiled)
    rows = [
        (doc_id, f"this page was last seen by our dear visitor number {doc_id}")
        for doc_id in range(num_copies)
    ]
    deduplicated_df = deduplicate_lines(make_documents_df(spark, rows), block_lines=256)
    assert (
        list(collect_by_id(deduplicated_df.filter("n_removed = 0"))) == [0]
        and len(tiled_row_counts) == 3
        and max(tiled_row_counts) < 3 * num_copies
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()
