"""Toxicity scoring on deobfuscated text, so that obfuscated insults are detected too.

The classifier is a sparse logistic regression over cues: word and word-prefix features. Its weights
are non-negative, so padding an insult with benign text cannot lower the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    from_list_array,
    run_starts,
    sigmoid,
    sorted_distinct,
)
from fleetvitals.llm.common.corpus import sample_labelled_documents, select_id_and_text
from fleetvitals.llm.common.tasks import (
    ROW_BITS,
    Batches,
    Columns,
    MaterializeFn,
    map_batches,
    map_texts,
    slice_batches_by_bytes,
    workspace,
)
from fleetvitals.llm.common.words import BYTE_MASKS, Words, split_normalized_words
from fleetvitals.llm.deobfuscation import fit_character_model, deobfuscate
from fleetvitals.llm.jaccard_join import compute_band_hashes

MAX_EXAMPLES = 20_000
PREFIX_BYTES = range(4, 9)

# The G statistic at which a cue's L1 penalty is 1. Stronger cues are penalised less, as in the adaptive lasso.
_BASELINE_G_STATISTIC = 16
_MIN_PENALTY = 0.02
# Insults tend to co-occur, so the regression needs only some of them to fit the training data. A cue that
# reaches this G statistic and precision keeps enough weight to trigger a toxic prediction on its own.
_STRONG_CUE_G_STATISTIC = 21
_STRONG_CUE_PRECISION = 0.98
_STRONG_CUE_LOGIT = 1.0
# Examples that match on any of these MinHashes are near-duplicates and are counted once.
_NUM_MINHASHES = 4
_COORDINATE_DESCENT_PASSES = 40
_ROW_MASK = np.uint64((1 << ROW_BITS) - 1)
_PREFILTER_BITS = 18


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, text indices) for whole words, then for each prefix length."""
    yield words.hashes & ~_ROW_MASK, words.owners
    prefixes = words.bytes_at(words.starts, words.lengths)
    lengths = words.lengths
    text_indices = words.owners
    for prefix_length in PREFIX_BYTES:
        eligible = np.flatnonzero(lengths >= prefix_length)
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        text_indices = text_indices[eligible]
        yield (
            prefixes & BYTE_MASKS[prefix_length]
        ) * GOLDEN_RATIO & ~_ROW_MASK, text_indices


@dataclass(frozen=True)
class CueIndex:
    """An index of sorted feature hashes for matching cues in texts."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _PREFILTER_BITS] = True
        return prefilter

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, cue) matches as two index arrays, sorted by text."""
        pairs = []
        for features, text_indices in _hash_features(split_normalized_words(texts)):
            candidates = np.flatnonzero(
                self._sieve[(features >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            cue_indices = np.minimum(
                np.searchsorted(self.hashes, features[candidates]), len(self.hashes) - 1
            )
            pairs.append(
                (text_indices[candidates] << 32 | cue_indices)[
                    self.hashes[cue_indices] == features[candidates]
                ]
            )
        return np.divmod(sorted_distinct(np.concatenate(pairs)), 1 << 32)


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size character model for deobfuscation, plus the classifier's cues, weights and bias."""

    characters: np.ndarray
    cues: CueIndex
    weights: np.ndarray
    bias: float


def _count_features(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches_by_bytes(batches, 4 << 20):
        keys = [
            hashes | indices.view(np.uint64)
            for hashes, indices in _hash_features(split_normalized_words(batch["text"]))
        ]
        keys = sorted_distinct(np.concatenate(keys))
        features = keys & ~_ROW_MASK
        group_starts = run_starts(keys >> ROW_BITS)
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[keys & _ROW_MASK]
        yield {
            "feature": features[group_starts].view(np.int64),
            "texts": np.diff(group_starts, append=len(keys)),
            "toxic": np.add.reduceat(is_toxic, group_starts),
        }


def _drop_near_duplicates(examples: DataFrame) -> pd.DataFrame:
    """Return `doc_id` and `label`, dropping near-duplicates of an earlier example with the same label.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """
    sample = examples.drop("text").toArrow().sort_by("doc_id")
    labels = sample.select(["doc_id", "label"]).to_pandas()
    minhashes = from_list_array(sample["likeness"].combine_chunks())[0].reshape(
        -1, _NUM_MINHASHES
    )
    return labels[
        ~np.any(
            [
                labels.assign(hash=band).duplicated(["label", "hash"])
                for band in minhashes.T
            ],
            axis=0,
        )
    ]


def _select_cues(
    examples: DataFrame, prior: float, materialize: MaterializeFn
) -> tuple[CueIndex, np.ndarray, np.ndarray, np.ndarray]:
    """Return the features that could get a non-zero weight, with their G statistics, precisions and L1 penalties.

    Each toxic example contributes less than 1 to the magnitude of a weight's gradient, so a feature whose
    penalty is at least its toxic example count stays at 0. Pruning those features does not change the fit.
    """

    def g_statistic_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (expected_rate * F.col("texts")))
        ).otherwise(0)

    partial_counts = map_batches(
        examples, _count_features, "feature bigint, texts bigint, toxic bigint"
    )
    g_statistic = 2 * (
        g_statistic_term(F.col("toxic"), prior)
        + g_statistic_term(F.col("texts") - F.col("toxic"), 1 - prior)
    )
    features = materialize(
        partial_counts.groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= 2) & (F.col("toxic") > prior * F.col("texts")))
        .withColumn("evidence", g_statistic)
    )
    # Small training sets cannot produce large G statistics, so cap the baseline relative to the strongest cue.
    baseline = min(
        _BASELINE_G_STATISTIC, (features.agg(F.max("evidence")).first()[0] or 0) / 2
    )
    penalty = F.greatest(
        (baseline / F.greatest("evidence", F.lit(1e-3))) ** 2, F.lit(_MIN_PENALTY)
    )
    candidates = features.filter(penalty < F.col("toxic"))
    table = candidates.select(
        "feature", "evidence", F.col("toxic") / F.col("texts"), penalty
    ).toArrow()
    hashes, *statistics = (column.to_numpy() for column in table.columns)
    order = np.argsort(hashes.view(np.uint64))
    return CueIndex(hashes.view(np.uint64)[order]), *(
        values[order] for values in statistics
    )


def _fit_weights(
    examples_by_cue: list[np.ndarray],
    labels: np.ndarray,
    g_statistics: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the penalised logistic loss by coordinate descent. `examples_by_cue` holds each cue's example indices."""
    weights = np.zeros(len(examples_by_cue))
    logits = np.zeros(len(labels))
    bias = -1.0
    strongest_first = np.argsort(-g_statistics, kind="stable")
    for iteration in range(_COORDINATE_DESCENT_PASSES):
        probabilities = sigmoid(logits + bias)
        bias += (labels - probabilities).sum() / (
            (probabilities * (1 - probabilities)).sum() + 1
        )
        # Most weights stay at zero, so cues outside the active set are only revisited periodically.
        for cue in strongest_first[
            (weights[strongest_first] > 0) | (iteration % 8 == 0)
        ]:
            probabilities = sigmoid(logits[examples_by_cue[cue]] + bias)
            gradient = (labels[examples_by_cue[cue]] - probabilities).sum() - penalties[
                cue
            ]
            step = max(
                min(gradient / ((probabilities * (1 - probabilities)).sum() + 1e-3), 2),
                -2,
                -weights[cue],
            )
            weights[cue] += step
            logits[examples_by_cue[cue]] += step
    return weights, bias


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on `labels.toxic` (0 or 1, keyed by `doc_id`).

    The classifier trains on at most `max_examples` labelled documents, with no separate limit on the
    number of cues. Null labels are ignored, a document with conflicting labels is toxic, and
    near-duplicates with the same label count once. Without toxic examples no text is predicted toxic.
    """
    spark = documents.sparkSession
    character_model = fit_character_model(select_id_and_text(documents))
    broadcast_model = spark.sparkContext.broadcast(character_model)

    def preprocess_batch(batch: pa.RecordBatch) -> Columns:
        texts = deobfuscate(batch["text"], broadcast_model.value)
        shingles, shingle_counts = split_normalized_words(texts).ngrams(3)
        minhashes = np.zeros((len(batch), _NUM_MINHASHES), np.uint64)
        minhashes[shingle_counts > 0] = compute_band_hashes(
            shingles, shingle_counts, _NUM_MINHASHES, rows=2
        )
        signatures = to_list_array(
            minhashes.ravel(), np.full(len(batch), _NUM_MINHASHES)
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "text": texts,
            "likeness": signatures,
        }

    def extract_cues(batch: pa.RecordBatch) -> Columns:
        text_indices, cue_indices = cues.found_in(batch["text"])
        return {
            "label": batch["label"],
            "cues": to_list_array(
                cue_indices, np.bincount(text_indices, minlength=len(batch))
            ),
        }

    with workspace(spark) as materialize:
        sample = sample_labelled_documents(documents, labels, "toxic", max_examples)
        sample = materialize(
            map_texts(
                sample,
                preprocess_batch,
                "doc_id bigint, label boolean, text string, likeness array<bigint>",
            )
        )
        deduplicated = _drop_near_duplicates(sample)
        examples = sample.join(
            F.broadcast(
                spark.createDataFrame(pa.table({"doc_id": deduplicated["doc_id"]}))
            ),
            "doc_id",
        )
        prior = (deduplicated["label"].sum() + 0.5) / (len(deduplicated) + 1)
        cues, g_statistics, precision, penalties = _select_cues(
            examples, prior, materialize
        )
        featurized = map_texts(examples, extract_cues, "label boolean, cues array<int>")
        example_labels, cue_lists = (
            column.combine_chunks() for column in featurized.toArrow().columns
        )
    cue_indices, counts = from_list_array(cue_lists)
    # There can be millions of cue occurrences, so use the smallest dtype that fits the example indices.
    example_indices = np.repeat(
        np.arange(len(counts), dtype=np.min_scalar_type(len(counts))), counts
    )[np.argsort(cue_indices)]
    examples_by_cue = np.split(
        example_indices,
        np.cumsum(np.bincount(cue_indices, minlength=len(g_statistics))),
    )[:-1]
    weights, bias = _fit_weights(
        examples_by_cue,
        np.asarray(example_labels).astype(float),
        g_statistics,
        penalties,
    )
    is_strong = (g_statistics >= _STRONG_CUE_G_STATISTIC) & (
        precision >= _STRONG_CUE_PRECISION
    )
    weights[is_strong] = np.maximum(weights[is_strong], _STRONG_CUE_LOGIT - bias)
    return ToxicityModel(
        character_model, CueIndex(cues.hashes[weights > 0]), weights[weights > 0], bias
    )


def deobfuscate_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the deobfuscated, lowercased `text` that the classifier uses. Null text becomes empty."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model.characters)

    def deobfuscate_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": deobfuscate(batch["text"], broadcast_model.value),
        }

    return map_texts(
        select_id_and_text(documents), deobfuscate_batch, "doc_id bigint, text string"
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5) and `n_cues` (cues matched) for every row.

    The score depends only on the full `text`, so identical texts score the same. Null and empty texts
    get the lowest score. Rows with a null or duplicate id are scored like any other, empty input gives
    empty output, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        text_indices, cue_indices = model.cues.found_in(
            deobfuscate(batch["text"], model.characters)
        )
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(
                model.bias
                + np.bincount(text_indices, model.weights[cue_indices], len(batch))
            ),
            "n_cues": np.bincount(text_indices, minlength=len(batch)),
        }

    scored = map_texts(
        select_id_and_text(documents),
        score_batch,
        "doc_id bigint, score double, n_cues bigint",
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_cues",
    )
