"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction

import pytest

from fleetvitals.llm import queries
from fleetvitals.llm.common import linking
from fleetvitals.llm.jaccard_join import choose_banding, cluster_by_jaccard
from fleetvitals.specifications import load_specification
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    min_text_per_id,
    brute_force_components,
    generate_text,
    meets_jaccard_threshold,
    make_shingles,
)
from tests.support import assert_matches_sql


def brute_force_clusters(texts):
    shingles = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    return brute_force_components(
        shingles,
        lambda a, b: meets_jaccard_threshold(shingles[a], shingles[b], Fraction(4, 5)),
    )


def outcome(clusters_df):
    rows = collect_by_id(clusters_df)
    assert all(
        row["kept"] == (row["class_id"] == doc_id) for doc_id, row in rows.items()
    )
    return {doc_id: (row["n_links"], row["class_id"]) for doc_id, row in rows.items()}


def test_links_and_clusters_match_brute_force_with_groups_split_into_blocks(spark):
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 60_000)
    chain = [generate_text(3, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, step))
    numbered_words = [f"n{i}" for i in range(14)]
    texts = [
        *reversed(chain),
        *(apply_random_edits(base_text, seed % 5, seed) for seed in range(80)),
        *(generate_text(seed, 40) for seed in range(10, 30)),
        *(
            long_text,
            apply_random_edits(long_text, 300, 1),
            base_text.upper().replace(" ", "\n "),
        ),
        # Sharing 8 of 10 shingles is exactly at the threshold; 7 of 10 is below it.
        *(" ".join(numbered_words[:length]) for length in (14, 12, 11)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [*enumerate(texts, -5), (3, chain[0]), (40, texts[45]), (None, base_text)]
    expected = brute_force_clusters(min_text_per_id(rows))
    assert len({num_links for num_links, _ in expected.values()}) > 10
    assert (
        outcome(cluster_by_jaccard(make_documents_df(spark, rows), block_rows=8))
        == expected
    )


def test_sample_corpus_matches_sql_specification(spark, medium_corpus):
    clusters_df = queries.near_duplicate_documents(spark, medium_corpus)
    assert_matches_sql(
        clusters_df, medium_corpus, load_specification("near_duplicate_documents")
    )


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def spy_tiled(*args, tiled=linking.tiled):
        tiled_row_counts.append(tiled(*args).count())
        return tiled(*args)

    tiled_row_counts = []
    num_copies = 5000
    text = generate_text(1, 100, 10**6)
    monkeypatch.setattr(linking, "tiled", spy_tiled)
    rows = [
        *((doc_id, f"{text} visitor {doc_id}") for doc_id in range(num_copies)),
        (num_copies, f"{text} {generate_text(2, 15)}"),
    ]
    assert set(
        outcome(
            cluster_by_jaccard(make_documents_df(spark, rows), block_rows=64)
        ).values()
    ) == {(num_copies, 0)}
    assert tiled_row_counts[0] < 4 * num_copies


def test_empty_input_returns_no_rows(spark):
    assert outcome(cluster_by_jaccard(make_documents_df(spark, []))) == {}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    num_bands, rows_per_band = choose_banding(threshold, 0.999, 128)
    assert (
        num_bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** num_bands >= 0.999
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)
