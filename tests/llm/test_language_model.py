"""Tests for the log-bilinear model's numerics, and for exact token counts and held-out likelihood on Spark."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import language_model, queries
from fleetvitals.llm.language_model import (
    fit_language_model,
    score_documents,
    score_tokens,
)
from fleetvitals.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    min_text_per_id,
    generate_text,
    collect_records,
    table,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def assert_matches_baseline(scores, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        train_counts, row = [counts[token] for token in tokens(text)], scores[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in train_counts),
            rel=1e-9,
        )
        assert -math.inf < row["score"] < 0
    return counts.total()


@pytest.fixture
def network():
    network = LogBilinear(1 / np.arange(1.0, 31), context=2, width=4, classes=4)
    network.parameters[:] = 0.5 * np.random.default_rng(1).standard_normal(
        network.parameters.shape
    )
    return network


def test_probabilities_sum_to_one_for_any_context(network):
    for context in ([network.start, network.start], [network.start, 3], [29, 0]):
        log_probs = [
            network.log_probabilities(np.array([*context, symbol]))[0]
            for symbol in range(network.start)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_noise_contrastive_likelihood(network):
    stream = np.array([30, 30, 4, 17, 4, 30, 30, 0, 29, 1])
    noise = np.array([[0, 4, 9], [1, 1, 20]])

    def log_likelihood(parameters):
        (inputs, positions, symbol_vectors, class_vectors), total = (
            network._tables(parameters),
            0,
        )
        for i, target in enumerate(stream[2:]):
            if target != network.start:
                prediction = np.append(
                    sum(inputs[stream[i + k]] @ positions[k] for k in range(2))[:-1], 1
                )
                for symbol, sign in (
                    (target, 1),
                    *((negative, -1) for negative in noise[i // 4]),
                ):
                    for vector in (
                        symbol_vectors[symbol],
                        class_vectors[network.class_of[symbol]],
                    ):
                        total -= np.logaddexp(
                            0, -sign * (vector @ prediction - np.log(3))
                        )
        return total

    for direction in np.random.default_rng(2).standard_normal(
        (5, *network.parameters.shape)
    ):
        numerical_derivative = sum(
            log_likelihood(network.parameters + step * direction) / (2 * step)
            for step in (1e-5, -1e-5)
        )
        assert (network.gradient(stream, noise) * direction).sum() == pytest.approx(
            numerical_derivative, rel=1e-3, abs=1e-3
        )


def test_counts_are_exact_beyond_broadcast_limit_and_model_learns_word_order(spark):
    phrases = " ".join(
        f"{word} then{word}" for word in generate_text(1, 40_000, 30).split()
    )
    train_texts = [
        *EDGE_CASE_TEXTS,
        phrases,
        phrases,
        *(generate_text(seed, 300) for seed in range(20)),
    ]
    model = fit_language_model(
        make_documents_df(spark, list(enumerate(train_texts))),
        broadcast_tokens=100,
        epochs=2,
    )
    eval_texts = [
        "w7 thenw7 w9 thenw9 w3 thenw3",
        "thenw9 thenw3 thenw7 w7 w9 w3",
        "unseen W1 École",
        generate_text(99, 150_000),
    ]
    rows = [
        *enumerate([*eval_texts, *train_texts[:8], eval_texts[0]]),
        (0, eval_texts[0]),
        (2, "zzz"),
        (None, "w1"),
    ]
    scores = collect_by_id(score_documents(make_documents_df(spark, rows), model))
    assert model.train_tokens == assert_matches_baseline(
        scores, min_text_per_id(rows), train_texts
    )
    assert 0 < len(model.vocabulary.tokens) <= 100 < model.distinct_tokens
    assert scores[0]["score"] > scores[1]["score"] + 3
    assert scores[0]["score"] == pytest.approx(scores[12]["score"], rel=1e-5)


def test_next_token_probabilities_sum_to_one(spark):
    train_texts = [generate_text(seed, 3000, 300) for seed in range(20)]
    model = fit_language_model(
        make_documents_df(spark, list(enumerate(train_texts))),
        words=20,
        broadcast_tokens=100,
    )
    bigrams_df = make_documents_df(
        spark,
        list(enumerate(f"w1 {word}" for word in {"", *" ".join(train_texts).split()})),
    )
    token_scores = collect_records(score_tokens(bigrams_df, model))
    # The small remaining probability mass is reserved for tokens not seen in training.
    assert (
        0.998
        < sum(10 ** row["score"] for row in token_scores if row["position"] == 1)
        < 1
    )
    for doc_id, doc_row in collect_by_id(score_documents(bigrams_df, model)).items():
        assert doc_row["score"] == pytest.approx(
            sum(row["score"] for row in token_scores if row["doc_id"] == doc_id)
        )


def test_scores_are_independent_of_partitioning_and_match_reference_forward_pass(spark):
    rows = [(seed, generate_text(seed, 200, 300)) for seed in range(100)]
    documents_df = make_documents_df(spark, rows)
    models = [
        fit_language_model(documents_df.repartition(n), words=50, shard_tokens=2000)
        for n in (1, 16)
    ]
    scores, repartitioned_scores = (
        collect_by_id(score_documents(documents_df, model)) for model in models
    )
    assert [scores[n]["score"] for n in scores] == pytest.approx(
        [repartitioned_scores[n]["score"] for n in scores], rel=1e-6
    )

    vocabulary = models[0].vocabulary
    network = models[0].network
    inputs, positions, symbol_vectors, class_vectors = network._tables(
        network.parameters.astype(float)
    )
    counts = Counter(token for _, text in rows for token in tokens(text))
    symbol_counts = network.priors[0] * (counts.total() + 0.1 * (len(counts) + 256))
    for doc_id, text in rows[:5]:
        context, expected_score = [network.start] * network.context, 0
        symbols = vocabulary.look_up(language_model._tokenize(pa.array([text]))[0])[1]
        for token, symbol in zip(tokens(text), symbols, strict=True):
            prediction = np.append(
                sum(
                    inputs[prev_symbol] @ positions[k]
                    for k, prev_symbol in enumerate(context)
                )[:-1],
                1,
            )
            class_weights = np.exp(class_vectors @ prediction) * network.priors[1]
            class_id = network.class_of[symbol]
            symbol_weights = (
                np.exp(symbol_vectors @ prediction)
                * network.priors[0]
                * (network.class_of == class_id)
            )
            prob_given_symbol = (counts[token] + 0.1) / symbol_counts[symbol]
            expected_score += math.log10(
                class_weights[class_id]
                / class_weights.sum()
                * symbol_weights[symbol]
                / symbol_weights.sum()
                * prob_given_symbol
            )
            context = [*context[1:], symbol]
        assert scores[doc_id]["score"] == pytest.approx(expected_score, rel=1e-5)


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_corpus):
    texts = {row["doc_id"]: row["text"] for row in table(medium_corpus, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores = collect_by_id(queries.language_model_scores(spark, medium_corpus))
    num_train_tokens = assert_matches_baseline(
        scores,
        texts,
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
    )
    assert all(
        (row["held_out"], row["train_tokens"])
        == (doc_id in held_out_ids, num_train_tokens)
        for doc_id, row in scores.items()
    )
    assert (
        np.mean(
            [
                scores[doc_id]["score"] > scores[doc_id]["base_score"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.9
    )


def test_empty_training_set_treats_all_tokens_as_unseen(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert_matches_baseline(
        collect_by_id(
            score_documents(make_documents_df(spark, [(1, "a b"), (2, None)]), model)
        ),
        {1: "a b", 2: None},
        [],
    )
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
