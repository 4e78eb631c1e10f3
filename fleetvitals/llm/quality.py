"""Rank documents by quality with a Bradley-Terry model, and threshold the ranking at a quantile.

A document's strength is linear in its features: text statistics, and the hashed words and character
n-grams that it contains. The probability that one document is preferred to another is the logistic
function of the difference between their strengths.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    chunk_by_weight,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    reduce_rows,
    run_starts,
    sigmoid,
    sorted_distinct,
)
from fleetvitals.llm.common.corpus import (
    sample_labelled_documents,
    deduplicate_by_id,
    select_id_and_text,
)
from fleetvitals.llm.common.tasks import ROW_BITS, Columns, map_texts
from fleetvitals.llm.common.words import (
    Words,
    split_normalized_words,
    hash_to_counter_index,
    split_on_whitespace,
)
from fleetvitals.scratch import spilled

MAX_EXAMPLES = 20_000
MAX_PAIRS = 40_000
FEATURES = (
    *("log_words", "log_word_bytes", "log_line_words", "short_words", "long_words"),
    *("capitals", "digits", "symbols", "punctuation"),
    *(
        "repeated_words",
        "commonest_word",
        "repeated_trigrams",
        "commonest_trigram",
        "stutter",
    ),
)
# Number of hash buckets for words and their prefixes and suffixes. A bucket index fits in two bytes.
NUM_TERM_BUCKETS = 1 << 16
_AFFIX_BYTES = 3

# Each feature's linear spline has knots at these quantiles of the training examples.
_KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
_RIDGE_PENALTY = 3e-4
_NEWTON_STEPS = 15
_SOLVER_STEPS = 25
_TERMS_PER_BATCH = 1 << 20
# Bin width and maximum absolute strength of the histogram used to compute strength quantiles.
_BIN_WIDTH = 1 / 256
_MAX_STRENGTH = 256


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier item and the fraction that repeat the most frequent one."""
    keys = np.sort(
        lengths_to_row_indices(counts).view(np.uint64) << 64 - ROW_BITS
        | hashes >> ROW_BITS
    )
    group_starts = run_starts(keys)
    offsets = np.searchsorted(
        (keys[group_starts] >> 64 - ROW_BITS).view(np.int64), np.arange(len(counts) + 1)
    )
    repeats = np.diff(group_starts, append=len(keys)) - 1
    total = np.maximum(counts, 1)
    return (
        reduce_rows(np.add, repeats, offsets) / total,
        reduce_rows(np.maximum, repeats, offsets) / total,
    )


def _count_masked_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `FEATURES`."""
    words = split_on_whitespace(texts)
    data = words.data
    n_bytes = np.diff(words.text_offsets)
    n_words = np.maximum(words.counts, 1)
    is_upper = data - ord("A") < 26
    is_digit = data - ord("0") < 10
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_symbol = (data - ord("!") < 94) & ~(
        is_upper | is_digit | is_punctuation | (data - ord("a") < 26)
    )
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values, words.offsets) / n_words

    length_stats = (
        words.counts,
        average_over_words(words.lengths),
        words.counts / _count_masked_bytes(words, data == ord("\n")),
    )
    return np.column_stack(
        [
            *map(np.log1p, length_stats),
            average_over_words(words.lengths <= 3),
            average_over_words(words.lengths >= 20),
            *(
                _count_masked_bytes(words, mask) / n_bytes
                for mask in (is_upper, is_digit, is_symbol, is_punctuation)
            ),
            *_repetition_ratios(words.hashes, words.counts),
            *_repetition_ratios(*words.ngrams(3)),
            average_over_words(repeats_previous),
        ]
    )


class TermVectors(NamedTuple):
    """Sparse L2-normalised binary term vectors, stored as each text's distinct `terms` and the number of terms per text."""

    terms: np.ndarray
    counts: np.ndarray

    def _parts(self) -> list[tuple[slice, np.ndarray]]:
        offsets = lengths_to_offsets(self.counts)
        return [
            (slice(*bounds), self.terms[slice(*offsets[list(bounds)])])
            for bounds in chunk_by_weight(self.counts, _TERMS_PER_BATCH)
        ]

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's vector with the term `weights`."""
        sums = np.zeros(len(self.counts))
        for rows, terms in self._parts():
            sums[rows] = reduce_rows(
                np.add, weights.take(terms), lengths_to_offsets(self.counts[rows])
            )
        return sums / np.sqrt(np.maximum(self.counts, 1))

    def per_term(self, text_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the texts' vectors, weighted by `text_weights`."""
        scaled_weights = text_weights / np.sqrt(np.maximum(self.counts, 1))
        sums = np.zeros(NUM_TERM_BUCKETS)
        for rows, terms in self._parts():
            sums += np.bincount(
                terms,
                np.repeat(scaled_weights[rows], self.counts[rows]),
                NUM_TERM_BUCKETS,
            )
        return sums


def extract_term_vectors(texts: pa.Array) -> TermVectors:
    """Hash each text's words, prefixes and suffixes into a term vector, ignoring case and punctuation."""
    words = split_normalized_words(texts)
    affix_lengths = np.minimum(words.lengths, _AFFIX_BYTES)
    term_hashes = (
        words.hashes,
        mix64(words.bytes_at(words.starts, affix_lengths)),
        mix64(~words.bytes_at(words.ends - affix_lengths, affix_lengths)),
    )
    keys = np.concatenate(
        [
            words.owners * NUM_TERM_BUCKETS
            + hash_to_counter_index(hashes, NUM_TERM_BUCKETS)
            for hashes in term_hashes
        ]
    )
    row_indices, terms = np.divmod(sorted_distinct(keys), NUM_TERM_BUCKETS)
    return TermVectors(
        terms.astype(np.uint16), np.bincount(row_indices, minlength=len(texts))
    )


@dataclass(frozen=True)
class Ranker:
    """Models strength as a linear spline of each feature, with the given `knots`, plus a weight per term."""

    centres: np.ndarray
    spreads: np.ndarray
    knots: np.ndarray
    weights: np.ndarray

    def basis(self, features: np.ndarray) -> np.ndarray:
        hinges = (np.maximum(features - knots, 0) for knots in self.knots)
        return np.hstack(
            [block / self.spreads for block in (features - self.centres, *hinges)]
        )

    def strengths(self, features: np.ndarray, terms: TermVectors) -> np.ndarray:
        # Sum row by row so that a text gets exactly the same strength regardless of its batch.
        dense_scores = (self.basis(features) * self.weights[:-NUM_TERM_BUCKETS]).sum(
            axis=1
        )
        return np.clip(
            dense_scores + terms.per_text(self.weights[-NUM_TERM_BUCKETS:]),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranker and the sorted strengths of its `preferred` and `rejected` training examples."""

    ranker: Ranker
    preferred: np.ndarray
    rejected: np.ndarray


def _solve_conjugate_gradient(
    matvec: Callable, preconditioner: Callable, residual: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = residual` by conjugate gradients; `preconditioner` is a cheap approximate inverse."""
    solution = np.zeros_like(residual)
    direction = np.zeros_like(residual)
    prev_norm_sq = 1.0
    initial_norm_sq = None
    for _ in range(_SOLVER_STEPS):
        preconditioned = preconditioner(residual)
        norm_sq = (residual * preconditioned).sum()
        initial_norm_sq = initial_norm_sq or norm_sq
        if norm_sq <= 1e-2 * initial_norm_sq:
            break
        direction = preconditioned + norm_sq / prev_norm_sq * direction
        prev_norm_sq = norm_sq
        product = matvec(direction)
        step_size = norm_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
    return solution


def _fit_pairwise_model(
    features: np.ndarray, terms: TermVectors, winners: np.ndarray, losers: np.ndarray
) -> QualityModel:
    """Minimise the logistic loss on the pairwise feature differences with Newton's method."""
    sample = features if len(features) else np.zeros((1, len(FEATURES)))
    weights = np.zeros(len(FEATURES) * (1 + len(_KNOT_QUANTILES)) + NUM_TERM_BUCKETS)
    ranker = Ranker(
        sample.mean(axis=0),
        np.maximum(sample.std(axis=0), 0.02),
        np.quantile(sample, _KNOT_QUANTILES, axis=0),
        weights,
    )
    basis = ranker.basis(features)
    ridge = _RIDGE_PENALTY * max(len(winners), 1)
    differences = basis[winners] - basis[losers]

    def compute_margins(vector: np.ndarray) -> np.ndarray:
        strengths = basis @ vector[:-NUM_TERM_BUCKETS] + terms.per_text(
            vector[-NUM_TERM_BUCKETS:]
        )
        return strengths[winners] - strengths[losers]

    def sum_weighted_differences(pair_weights: np.ndarray) -> np.ndarray:
        text_weights = np.bincount(winners, pair_weights, len(basis)) - np.bincount(
            losers, pair_weights, len(basis)
        )
        return np.concatenate([text_weights @ basis, terms.per_term(text_weights)])

    def compute_newton_step(gradient: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
        # The few dense features are strongly correlated, so their block of the Hessian is inverted directly.
        inverse_hessian = np.linalg.inv(
            (differences.T * curvatures) @ differences + ridge * np.eye(basis.shape[1])
        )
        return _solve_conjugate_gradient(
            lambda vector: sum_weighted_differences(
                curvatures * compute_margins(vector)
            )
            + ridge * vector,
            lambda vector: np.concatenate(
                [
                    inverse_hessian @ vector[:-NUM_TERM_BUCKETS],
                    vector[-NUM_TERM_BUCKETS:] / ridge,
                ]
            ),
            gradient,
        )

    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-compute_margins(weights))
        gradient = sum_weighted_differences(error_probs) - ridge * weights
        step = compute_newton_step(gradient, error_probs * (1 - error_probs))
        weights = weights + step
        if (gradient * step).sum() <= 1e-3 * ridge:
            break
    ranker = replace(ranker, weights=weights)
    strengths = ranker.strengths(features, terms)
    return QualityModel(
        ranker,
        np.sort(strengths[np.unique(winners)]),
        np.sort(strengths[np.unique(losers)]),
    )


def _collect_features(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, TermVectors]:
    """Collect the ids, labels, features and term vectors of a bounded sample to the driver, sorted by id."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = to_list_array(
            extract_text_features(batch["text"]).ravel(),
            np.full(len(batch), len(FEATURES)),
        )
        terms = to_binary_array(*extract_term_vectors(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": features,
            "terms": terms,
        }

    schema = "doc_id bigint, label boolean, features array<double>, terms binary"
    table = map_texts(sample, featurize_batch, schema).toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    data, offsets = from_binary_array(table["terms"].combine_chunks())
    terms = TermVectors(data.view(np.uint16), np.diff(offsets) // 2)
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), features, terms


def fit_from_preferences(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model on at most `max_pairs` distinct (`winner_id`, `loser_id`) pairs, sampled by a hash of the ids.

    Pairs with a null or unknown document id, or the same id on both sides, are ignored.
    """
    pairs = preferences.select(
        F.col("winner_id").cast("bigint"), F.col("loser_id").cast("bigint")
    )
    distinct_pairs = pairs.filter("winner_id != loser_id").distinct()
    sampled_pairs = (
        distinct_pairs.orderBy(F.xxhash64(*pairs.columns), *pairs.columns)
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.stack([column.to_numpy() for column in sampled_pairs.columns])
    referenced_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )
    sample = (
        deduplicate_by_id(select_id_and_text(documents))
        .join(F.broadcast(referenced_ids), "doc_id")
        .withColumn("label", F.lit(True))
    )
    doc_ids, _, features, terms = _collect_features(sample)
    return _fit_pairwise_model(
        features,
        terms,
        *np.searchsorted(doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]),
    )


def fit_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model on `labels.quality` (0 or 1, by `doc_id`), treating every positive as preferred to every negative.

    At most `max_examples` labelled documents form up to `max_pairs` random pairs, each used about equally
    often. Null labels are ignored, and a document with conflicting labels counts as 1. If either class
    is missing there are no pairs, and all documents get the same strength.
    """
    _, is_positive, features, terms = _collect_features(
        sample_labelled_documents(documents, labels, "quality", max_examples)
    )
    rng = np.random.default_rng(0)
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    n_pairs = min(max_pairs, len(class_indices[0]) * len(class_indices[1]))
    return _fit_pairwise_model(
        features,
        terms,
        *(rng.permutation(np.resize(indices, n_pairs)) for indices in class_indices),
    )


def _compute_threshold(
    strengths: DataFrame, model: QualityModel, quantile: float | None
) -> tuple[float, float]:
    """Return the strength threshold and the fraction of documents below it."""
    histogram = (
        strengths.groupBy(F.floor(F.col("strength") / _BIN_WIDTH).alias("bin"))
        .count()
        .toArrow()
        .sort_by("bin")
    )
    bins = histogram["bin"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not len(bins):
        return 0.0, 0.0
    # Candidate thresholds lie before, between and after the non-empty bins.
    thresholds = _BIN_WIDTH * np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    if quantile is None:
        net_errors = np.searchsorted(model.preferred, thresholds) - np.searchsorted(
            model.rejected, thresholds
        )
        best_thresholds = thresholds[net_errors == net_errors.min()]
        index = (
            np.abs(thresholds - (best_thresholds[0] + best_thresholds[-1]) / 2).argmin()
            if len(model.rejected)
            else 0
        )
    else:
        index = np.searchsorted(cdf, quantile, "right") - 1
    return float(thresholds[index]), float(cdf[index])


def score_quality(
    documents: DataFrame, model: QualityModel, quantile: float | None = None
) -> DataFrame:
    """Score each row by the strength of its full `text`, and mark the bottom `quantile` as rejected.

    The quantile is computed over all documents. It defaults to the one that best separates the
    model's preferred and rejected examples. Returns `doc_id`, `score` (the probability of being
    preferred to a document at the threshold), `predicted` (1 if `score` >= 0.5), `strength` and the
    `cut_quantile` that was applied. Documents tied at the threshold are all accepted.

    A null text is scored as an empty string. Rows with a null or duplicate id are scored normally,
    empty input gives empty output, and other columns are ignored.
    """
    if quantile is not None and not 0 <= quantile <= 1:
        raise ValueError("quantile must lie between 0 and 1")
    broadcast_ranker = documents.sparkSession.sparkContext.broadcast(model.ranker)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        strengths = broadcast_ranker.value.strengths(
            extract_text_features(batch["text"]), extract_term_vectors(batch["text"])
        )
        return {"doc_id": batch["doc_id"], "strength": strengths}

    strengths = spilled(
        map_texts(
            select_id_and_text(documents), score_batch, "doc_id bigint, strength double"
        )
    )
    threshold, cut_quantile = _compute_threshold(strengths, model, quantile)
    score = 1 / (1 + F.exp(threshold - F.col("strength")))
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return strengths.select(
        "doc_id",
        score.alias("score"),
        predicted,
        "strength",
        F.lit(cut_quantile).alias("cut_quantile"),
    )
