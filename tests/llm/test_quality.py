"""Test quality ranking: held-out accuracy, training on pairwise preferences, and the quantile threshold."""

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import quality, queries
from fleetvitals.llm.quality import (
    FEATURES,
    fit_from_labels,
    fit_from_preferences,
    score_quality,
    extract_text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    collect_records,
    table,
)


def make_text_with_junk(num_junk_words):
    """Return a synthetic 100-word text whose last `num_junk_words` words are deliberate junk."""
    return " ".join(
        [generate_text(num_junk_words, 100 - num_junk_words), *["###"] * num_junk_words]
    )


@pytest.fixture(scope="module")
def graded(spark):
    return make_documents_df(spark, [(n, make_text_with_junk(n)) for n in range(100)])


@pytest.fixture(scope="module")
def model(spark, graded):
    pairs = [
        (winner_id, winner_id + gap)
        for winner_id in range(0, 100, 2)
        for gap in (4, 10, 30)
    ]
    edge_case_pairs = [(None, 1), (1, 1), (5, 777), pairs[0]]
    return fit_from_preferences(
        graded,
        spark.createDataFrame(
            [*pairs, *edge_case_pairs], "winner_id long, loser_id long"
        ),
    )


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["Go go go go go!\n1, 2."]))[0],
            strict=True,
        )
    )
    expected = {
        "capitals": 1 / 22,
        "digits": 2 / 22,
        "symbols": 1 / 22,
        "punctuation": 2 / 22,
        "short_words": 1,
    }
    expected |= {
        "repeated_words": 2 / 7,
        "stutter": 2 / 7,
        "repeated_trigrams": 0,
        "log_line_words": np.log(4.5),
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_pairwise_model_ranks_unseen_documents_and_applies_quantile_threshold(
    graded, model
):
    scores = collect_by_id(score_quality(graded, model, quantile=0.3))
    assert (
        np.mean(
            [
                scores[doc_id]["strength"] > scores[doc_id + 10]["strength"]
                for doc_id in range(1, 90, 2)
            ]
        )
        >= 0.95
    )
    assert [
        row["predicted"]
        for row in sorted(scores.values(), key=lambda row: row["score"])
    ] == [0] * 30 + [1] * 70


def test_fit_and_quantile_match_reference_bradley_terry(spark):
    texts = pa.array([make_text_with_junk(n) for n in range(0, 60, 2)])
    pairs = [
        (winner, loser) for winner in range(30) for loser in range(winner + 1, 30, 4)
    ] + [(9, 3), (20, 18)]
    documents_df = make_documents_df(spark, list(enumerate(texts.to_pylist())))
    model = fit_from_preferences(
        documents_df, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )

    terms, counts = quality.extract_term_vectors(texts)
    term_matrix = np.array(
        [
            np.isin(np.unique(terms), doc_terms) / len(doc_terms) ** 0.5
            for doc_terms in np.split(terms, counts.cumsum()[:-1])
        ]
    )
    vectors = np.hstack([model.ranker.basis(extract_text_features(texts)), term_matrix])
    differences = np.array(
        [vectors[winner] - vectors[loser] for winner, loser in pairs]
    )
    weights = np.zeros(vectors.shape[1])
    ridge = quality._RIDGE_PENALTY * len(pairs)
    for _ in range(25):
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        hessian = differences.T * misrank_probs * (
            1 - misrank_probs
        ) @ differences + ridge * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, misrank_probs @ differences - ridge * weights
        )

    strengths = vectors @ weights
    scores = collect_by_id(score_quality(documents_df, model, quantile=0.4))
    assert [scores[n]["strength"] for n in range(30)] == pytest.approx(
        strengths, abs=0.05
    )
    assert {n for n in range(30) if not scores[n]["predicted"]} == set(
        np.argsort(strengths)[:12]
    )


def test_classifies_structurally_identical_texts_by_vocabulary(spark):
    rng = np.random.default_rng(1)
    # Two synthetic vocabularies of random six-letter words.
    vocabularies = rng.integers(ord("a"), ord("z") + 1, (2, 3000, 6), np.uint32).view(
        "U6"
    )[..., 0]
    documents_df = make_documents_df(
        spark, [(n, " ".join(rng.choice(vocabularies[n % 2], 60))) for n in range(1200)]
    )
    labels_df = documents_df.filter("doc_id < 800").selectExpr(
        "doc_id", "int(doc_id % 2) AS quality"
    )
    scores = collect_records(
        score_quality(documents_df, fit_from_labels(documents_df, labels_df))
    )
    assert (
        np.mean(
            [
                row["predicted"] == row["doc_id"] % 2
                for row in scores
                if row["doc_id"] >= 800
            ]
        )
        >= 0.97
    )


def test_scores_edge_case_rows_and_gives_ties_the_same_prediction(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        *[(50, make_text_with_junk(0)), (None, make_text_with_junk(0))] * 20,
    ]
    scores = collect_records(
        score_quality(make_documents_df(spark, rows), model, quantile=0.5)
    )
    assert len(scores) == len(rows) and all(0 <= row["score"] <= 1 for row in scores)
    assert {row["predicted"] for row in scores if row["doc_id"] in (50, None)} == {1}
    assert len({row["score"] for row in scores if row["doc_id"] in (0, 1)}) == 1


def test_classifies_held_out_documents(spark, medium_corpus):
    scores = collect_by_id(queries.quality_scores(spark, medium_corpus))
    labeled_scores = [
        (row["quality"], scores[row["doc_id"]])
        for row in table(medium_corpus, "labels")
    ]
    high_quality_preds, low_quality_preds = (
        [
            row["predicted"]
            for true_label, row in labeled_scores
            if row["held_out"] and true_label == label
        ]
        for label in (1, 0)
    )
    assert np.mean(high_quality_preds) >= 0.97 and np.mean(low_quality_preds) <= 0.1


def test_model_without_training_pairs_keeps_all_documents_and_handles_empty_input(
    spark, graded
):
    model = fit_from_labels(
        make_documents_df(spark, []),
        spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int"),
    )
    assert {
        row["predicted"] for row in collect_records(score_quality(graded, model))
    } == {1}
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
