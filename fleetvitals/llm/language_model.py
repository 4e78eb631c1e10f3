"""Document scoring with a log-bilinear language model trained on the corpus, plus a unigram baseline.

Exact counts of all training tokens are stored in a table that grows with the corpus. The most
frequent tokens get their own symbol in the network. Every other token maps to the symbol for its
suffix and receives a share of that symbol's probability in proportion to its count.

Rows are sharded and sorted by row hash, so the model does not depend on file layout, partitioning
or core count. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each round
trains one network replica per shard on a subset of the shards, then averages the replicas. Replicas
of an untrained network diverge and average poorly, so the number of shards per round starts small
and grows.
"""

import math
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_starts,
)
from fleetvitals.llm.common.corpus import deduplicate_by_id, select_id_and_text
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    sum_partition_arrays,
    slice_batches_by_bytes,
    workspace,
)
from fleetvitals.llm.common.words import split_on_whitespace
from fleetvitals.llm.log_bilinear import LogBilinear
from fleetvitals.scratch import spilled

# Additive smoothing constant, which is also the effective count of a token unseen in training.
SMOOTHING = 0.1

# A token is the word's hash with its lowest byte replaced by a hash of the word's suffix.
_NUM_SUFFIXES = 256
_SUFFIX_BYTES = 2
_END_TOKEN = 0
_COUNT_BUFFER_SIZE = 1 << 23
# Factor by which the number of shards grows from one training round to the next.
_ROUND_GROWTH_FACTOR = 8
# Each task emits only the sum of its replicas, so it takes several shards once all cores are busy. Affects performance only.
_SHARDS_PER_TASK = 8
_MAX_TASKS = 1 << 16


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens and per-text offsets. Texts are ASCII-lowercased, split on whitespace and given an end token."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    suffixes = (
        mix64(words.bytes_at(words.ends - suffix_lengths, suffix_lengths)).view(
            np.int64
        )
        & _NUM_SUFFIXES - 1
    )
    tokens = words.hashes.view(np.int64) & -_NUM_SUFFIXES | suffixes
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


@dataclass(frozen=True)
class Vocabulary:
    """Frequent `tokens` with their `counts` and `symbols`, plus the fallback symbol for each suffix."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_symbols: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (-1 if out of vocabulary) and its symbol."""
        indices = self._index.get_indexer(tokens)
        symbols = self.ending_symbols[tokens & _NUM_SUFFIXES - 1]
        in_vocab = np.flatnonzero(indices >= 0)
        symbols[in_vocab] = self.symbols[indices[in_vocab]]
        return indices, symbols


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. The network and vocabulary are bounded in size; `rare_counts` grows with the corpus."""

    network: LogBilinear
    vocabulary: Vocabulary
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def log_total(self, num_unseen: int) -> float:
        """Return log10 of the total smoothed count, including `num_unseen` unseen token types."""
        return math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + num_unseen)
        )

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Replace each rare `token` with `n_known` (1 if seen in training, else 0) and log10 of its smoothed count."""
        n_known = F.col("count").isNotNull().cast("bigint")
        smoothed_count = F.coalesce("count", F.lit(0)) + SMOOTHING
        joined_df = df.join(self.rare_counts, "token", "left")
        return joined_df.withColumns(
            {"n_known": n_known, "log_counts": F.log10(smoothed_count)}
        ).drop("token", "count")


class _ScoreTerms(NamedTuple):
    """Per-token log10 score terms: the smoothed count (term is 0 if `rare`) and the context's lift over the prior."""

    tokens: np.ndarray
    offsets: np.ndarray
    rare: np.ndarray
    log_counts: np.ndarray
    lifts: np.ndarray


def _pad_contexts(
    symbols: np.ndarray, offsets: np.ndarray, network: LogBilinear
) -> np.ndarray:
    return np.insert(symbols, np.repeat(offsets[:-1], network.context), network.start)


def _compute_score_terms(
    texts: pa.Array, vocabulary: Vocabulary, network: LogBilinear
) -> _ScoreTerms:
    tokens, offsets = _tokenize(texts)
    indices, symbols = vocabulary.look_up(tokens)
    lifts = (
        network.log_probabilities(_pad_contexts(symbols, offsets, network))
        - np.log(network.priors[0])[symbols]
    )
    log_counts = np.zeros(len(tokens))
    is_rare = indices < 0
    log_counts[~is_rare] = np.log10(vocabulary.counts[indices[~is_rare]] + SMOOTHING)
    return _ScoreTerms(tokens, offsets, is_rare, log_counts, lifts / np.log(10))


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    def aggregate_counts(token_arrays: list[np.ndarray]) -> Columns:
        return dict(
            zip(
                ("token", "count"),
                np.unique(np.concatenate(token_arrays), return_counts=True),
                strict=True,
            )
        )

    buffer = []
    for batch in slice_batches_by_bytes(batches):
        buffer.append(_tokenize(batch["text"])[0])
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _build_vocabulary(
    frequent_tokens: pa.Table, suffix_stats: pd.DataFrame, words: int, min_count: int
) -> tuple[Vocabulary, np.ndarray]:
    """Assign symbols to the most frequent tokens and all suffixes; return the vocabulary and smoothed symbol counts."""
    frequent_tokens = frequent_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = frequent_tokens["token"].to_numpy()
    counts = frequent_tokens["count"].to_numpy()
    words = min(words, np.count_nonzero(counts >= min_count))
    # A suffix symbol covers all tokens with that suffix that lack their own symbol, plus one unseen token.
    suffix_counts = (
        np.bincount(
            suffix_stats["ending"],
            suffix_stats["total"] + SMOOTHING * suffix_stats["tokens"],
            _NUM_SUFFIXES,
        )
        + SMOOTHING
    )
    suffix_counts -= np.bincount(
        tokens[:words] & _NUM_SUFFIXES - 1, counts[:words] + SMOOTHING, _NUM_SUFFIXES
    )
    symbol_counts = np.concatenate([counts[:words] + SMOOTHING, suffix_counts]).round(6)
    order = np.argsort(-symbol_counts, kind="stable")
    word_symbols, suffix_symbols = np.split(np.argsort(order), [words])
    symbols = np.concatenate(
        [word_symbols, suffix_symbols[tokens[words:] & _NUM_SUFFIXES - 1]]
    )
    return Vocabulary(tokens, counts, symbols, suffix_symbols), symbol_counts[order]


def _iter_shard_slices(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Yield (shard id, texts) in small slices that never cross a shard boundary."""
    for batch in slice_batches_by_bytes(batches):
        shards = batch["shard"].to_numpy()
        for start, end in pairwise([*run_starts(shards), len(shards)]):
            yield shards[start], batch["text"][start:end]


def _train_round(
    sharded_df: DataFrame, shards: range, vocabulary_bc: Broadcast, network: LogBilinear
) -> None:
    """Train one replica per shard and update `network` in place with their average, weighted by token count."""
    network_bc = sharded_df.sparkSession.sparkContext.broadcast(network)

    def train_shard(slices: Iterable[tuple[int, pa.Array]]) -> np.ndarray:
        replica = copy(network_bc.value)
        tokenized = (_tokenize(texts) for _, texts in slices)
        num_tokens = replica.train(
            _pad_contexts(vocabulary_bc.value.look_up(tokens)[1], offsets, replica)
            for tokens, offsets in tokenized
        )
        return np.append(replica.parameters.ravel(), 1.0) * num_tokens

    def train_partition(batches: Batches) -> np.ndarray:
        return sum(
            train_shard(slices)
            for _, slices in groupby(_iter_shard_slices(batches), itemgetter(0))
        )

    round_df = sharded_df.filter(F.col("shard").between(shards[0], shards[-1]))
    num_cores = sharded_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(num_cores, len(shards) // _SHARDS_PER_TASK), len(shards), _MAX_TASKS
    )
    sorted_df = round_df.repartitionById(num_tasks, "shard").sortWithinPartitions(
        "shard", "lot"
    )
    weighted_sum = sum_partition_arrays(
        sorted_df.drop("lot"), train_partition, network.parameters.size + 1
    )
    if weighted_sum[-1]:
        network.parameters = (
            (weighted_sum[:-1] / weighted_sum[-1])
            .astype(np.float32)
            .reshape(network.parameters.shape)
        )


def _train(
    texts_df: DataFrame,
    num_shards: int,
    epochs: int,
    vocabulary: Vocabulary,
    network: LogBilinear,
) -> None:
    row_hash = F.xxhash64("doc_id", "text")
    sharded_df = texts_df.select(
        "text",
        row_hash.alias("lot"),
        F.pmod(row_hash, F.lit(num_shards)).cast("int").alias("shard"),
    )
    vocabulary_bc = texts_df.sparkSession.sparkContext.broadcast(vocabulary)
    round_size = 1
    for _ in range(epochs):
        pending_shards = range(num_shards)
        while pending_shards:
            _train_round(
                sharded_df, pending_shards[:round_size], vocabulary_bc, network
            )
            pending_shards = pending_shards[round_size:]
            round_size = min(round_size * _ROUND_GROWTH_FACTOR, num_shards)


def fit_language_model(
    documents: DataFrame,
    words: int = 16_000,
    min_count: int = 10,
    context: int = 4,
    width: int = 16,
    classes: int = 64,
    epochs: int = 1,
    shard_tokens: int = 1 << 20,
    broadcast_tokens: int = 1 << 20,
) -> LanguageModel:
    """Count tokens and train the model on the full `text` of every row.

    Up to `words` tokens that occur at least `min_count` times get their own embedding of dimension
    `width`. Counts for at most `broadcast_tokens` tokens are broadcast to the executors; the rest stay
    in a table that is joined at scoring time. Training makes `epochs` passes over all texts, in shards
    of about `shard_tokens` tokens.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, every token is
    unseen.
    """
    texts_df = select_id_and_text(documents)
    partial_counts_df = map_batches(
        texts_df.select("text"), _count_tokens, "token bigint, count bigint"
    )
    counts_df = spilled(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    frequency_level = F.floor(4 * F.log2("count"))
    histogram = (
        counts_df.groupBy(
            F.col("token").bitwiseAND(_NUM_SUFFIXES - 1).alias("ending"),
            frequency_level.alias("level"),
        )
        .agg(F.count("*").alias("tokens"), F.sum("count").alias("total"))
        .toArrow()
        .to_pandas()
    )
    cumulative_tokens = (
        histogram.groupby("level")["tokens"].sum().sort_index(ascending=False).cumsum()
    )
    is_rare = frequency_level <= int(
        max(cumulative_tokens.index[cumulative_tokens > broadcast_tokens], default=-1)
    )
    vocabulary, symbol_counts = _build_vocabulary(
        counts_df.filter(~is_rare).toArrow(), histogram, words, min_count
    )
    network = LogBilinear(symbol_counts, context, width, classes)
    total_tokens = int(histogram["total"].sum())
    distinct_tokens = int(histogram["tokens"].sum())
    with workspace(texts_df.sparkSession):
        _train(texts_df, -(-total_tokens // shard_tokens), epochs, vocabulary, network)
    return LanguageModel(
        network, vocabulary, counts_df.filter(is_rare), total_tokens, distinct_tokens
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity` per document.

    Both scores are the log10 probability of the full text including its end token: `base_score` under
    the smoothed unigram model and `score` under the network. A null or empty text consists of the end
    token only. Rows with a null `doc_id` are dropped, and duplicate ids are resolved by keeping the
    text that sorts first. Empty input produces empty output, and other columns are ignored.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        terms = _compute_score_terms(batch["text"], *model_bc.value)
        n_tokens = np.diff(terms.offsets)
        n_rare = reduce_rows(np.add, terms.rare, terms.offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_rare,
            "log_counts": reduce_rows(np.add, terms.log_counts, terms.offsets),
            "lift": reduce_rows(np.add, terms.lifts, terms.offsets),
            "rare": to_list_array(terms.tokens[terms.rare], n_rare),
        }

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, lift double, rare array<bigint>"
    scored_df = spilled(
        map_texts(deduplicate_by_id(select_id_and_text(documents)), score_batch, schema)
    )
    rare_terms_df = model.with_counts(
        scored_df.select("doc_id", F.explode("rare").alias("token"))
    )
    terms_df = scored_df.drop("rare").unionByName(
        rare_terms_df, allowMissingColumns=True
    )
    totals_df = terms_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in terms_df.columns[1:])
    )
    scores = {
        "base_score": F.col("log_counts") - F.col("n_tokens") * model.log_total(1),
        "score": F.col("log_counts")
        - F.col("n_tokens") * model.log_total(_NUM_SUFFIXES)
        + F.col("lift"),
    }
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return (
        totals_df.withColumns(scores)
        .withColumn("perplexity", perplexity)
        .drop("log_counts", "lift")
    )


def score_tokens(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `position` and log10 probability `score` per token, for locating low-probability spans.

    A document's token scores sum to its `score` from `score_documents`. Null texts and null or
    duplicate ids are handled the same way as in that function.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        terms = _compute_score_terms(batch["text"], *model_bc.value)
        return {
            "doc_id": batch["doc_id"].take(
                lengths_to_row_indices(np.diff(terms.offsets))
            ),
            "position": concat_ranges(0, np.diff(terms.offsets)),
            "token": pa.array(terms.tokens, mask=~terms.rare),
            "log_counts": terms.log_counts,
            "lift": terms.lifts,
        }

    schema = (
        "doc_id bigint, position bigint, token bigint, log_counts double, lift double"
    )
    scored_df = spilled(
        map_texts(deduplicate_by_id(select_id_and_text(documents)), score_batch, schema)
    )
    rare_terms_df = model.with_counts(scored_df.dropna())
    terms_df = scored_df.filter(F.col("token").isNull()).unionByName(
        rare_terms_df, allowMissingColumns=True
    )
    log_prob = F.col("log_counts") - model.log_total(_NUM_SUFFIXES) + F.col("lift")
    return terms_df.select("doc_id", "position", log_prob.alias("score"))
