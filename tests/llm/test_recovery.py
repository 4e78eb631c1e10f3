"""Test that corpus jobs return the same rows when shuffle output is lost mid-run, as on executor failure."""

import pytest

import corpus_pipeline
from fleetvitals.llm import queries
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [
        queries.token_file_export,
        queries.sequence_packing,
        queries.deduplicated_lines,
        queries.near_duplicate_documents,
        queries.embedding_near_duplicates,
        queries.secret_report,
        queries.benchmark_contamination,
        queries.tokenizer_alignment,
        queries.best_fit_packing,
        queries.phrase_collocations,
        corpus_pipeline.run,
    ],
)
def test_result_is_unchanged_after_shuffle_loss(spark, small_corpus, request, job):
    expected = collect_sorted_rows(job(spark, small_corpus))
    lost_shuffles = request.getfixturevalue("lost_shuffles")
    assert collect_sorted_rows(job(spark, small_corpus)) == expected and lost_shuffles


@pytest.mark.parametrize(
    "job",
    [queries.toxicity_scores, queries.quality_scores, queries.language_model_scores],
)
def test_model_scores_are_unchanged_after_shuffle_loss_during_training(
    spark, small_corpus, request, job
):
    expected = [
        pytest.approx(row, rel=1e-6)
        for row in collect_sorted_rows(job(spark, small_corpus))
    ]
    lost_shuffles = request.getfixturevalue("lost_shuffles")
    assert collect_sorted_rows(job(spark, small_corpus)) == expected and lost_shuffles
