"""A log-bilinear language model (Mnih and Teh, 2012), trained by noise-contrastive estimation (NCE).

The predicted vector is the sum of the context embeddings, each multiplied by its position matrix.
A token's score is the dot product of its output embedding with that vector. Scores are relative to
the unigram distribution, which is also the noise distribution, so an untrained model is the unigram
model. Tokens are grouped into frequency classes, and P(token) = P(class) * P(token | class) is
normalised exactly by two small softmaxes.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from fleetvitals.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    run_starts,
    sigmoid,
)

# Each group of NOISE_GROUP_SIZE consecutive tokens shares the same NOISE_SAMPLES noise samples.
NOISE_GROUP_SIZE = 32
NOISE_SAMPLES = 8
LEARNING_RATE = 0.1

_NOISE_TABLE_SIZE = 1 << 20
# The minibatch size grows with the tokens seen: frequent updates early, then cheaper and more stable ones.
_SMALLEST_STEP, _LARGEST_STEP = 1024, 16384
_SCORING_BATCH_TOKENS = 1 << 15


def _scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to `target[row_indices]`, accumulating duplicate indices. Float pairs are added as complex numbers."""
    flat_target = target.view(np.complex64).ravel()
    width = target.shape[1] // 2
    np.add.at(
        flat_target,
        (row_indices.reshape(-1, 1) * width + np.arange(width)).ravel(),
        values.view(np.complex64).ravel(),
    )


def _log_softmax_at(
    embeddings: np.ndarray, predictions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each prediction's log-softmax over `embeddings`, evaluated at its target index."""
    logits = embeddings @ predictions.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


class LogBilinear:
    """A log-bilinear model over a vocabulary with the given `frequencies`, in descending order.

    An extra token, `start`, pads contexts. A stream is an array of token ids in which every text is
    preceded by `context` copies of `start`.
    """

    def __init__(
        self, frequencies: np.ndarray, context: int, width: int, classes: int
    ) -> None:
        if context < 1 or width < 2 or width % 2:
            raise ValueError("the context must be positive and the width even")
        self.context = context
        self.width = width
        self.start = len(frequencies)
        # Balancing classes by total square-root frequency keeps the softmax small for frequent tokens.
        sqrt_freqs = np.sqrt(frequencies)
        self.class_offsets = np.append(
            run_starts(
                (np.cumsum(sqrt_freqs) - sqrt_freqs) * classes // sqrt_freqs.sum()
            ),
            len(frequencies),
        )
        self.class_of = lengths_to_row_indices(np.diff(self.class_offsets)).astype(
            np.int16
        )
        unigram_probs = frequencies / frequencies.sum()
        self.priors = unigram_probs, np.add.reduceat(
            unigram_probs, self.class_offsets[:-1]
        )
        self.table_rows = (
            self.start + 1,
            context * width,
            self.start,
            len(self.priors[1]),
        )
        self.parameters = np.zeros((sum(self.table_rows), width), np.float32)
        input_table, position_matrices, *_ = self._tables(self.parameters)
        input_table[:] = 0.1 * np.random.default_rng(0).standard_normal(
            input_table.shape
        )
        position_matrices[:] = np.eye(width) / context

    def _tables(self, parameters: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, position matrices, and token and class output embeddings."""
        input_table, position_matrices, *output_tables = np.split(
            parameters, np.cumsum(self.table_rows)[:-1]
        )
        return (
            input_table,
            position_matrices.reshape(self.context, self.width, self.width),
            *output_tables,
        )

    def _predict(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every token's input embedding, and the predicted vector for each token after the first context.

        The last coordinate of a prediction is fixed at 1, so that of an output embedding acts as its bias.
        """
        input_table, position_matrices, *_ = self._tables(self.parameters)
        embeddings = input_table.take(stream, axis=0)
        num_targets = len(stream) - self.context
        predictions = embeddings[:num_targets] @ position_matrices[0]
        for position in range(1, self.context):
            predictions += (
                embeddings[position : position + num_targets]
                @ position_matrices[position]
            )
        predictions[:, -1] = 1
        return embeddings, predictions

    def gradient(self, stream: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the NCE log-likelihood gradient for each token and its class against its group's `noise` samples."""
        gradient = np.zeros_like(self.parameters)
        _, position_matrices, *output_tables = self._tables(self.parameters)
        grad_inputs, grad_positions, *grad_outputs = self._tables(gradient)
        embeddings, predictions = self._predict(stream)
        pad_indices = np.flatnonzero(stream[self.context :] == self.start)
        targets = np.minimum(stream[self.context :], self.start - 1)
        predictions[pad_indices] = 0
        grouped_predictions = predictions.reshape(len(noise), -1, self.width)
        log_num_noise = np.float32(np.log(noise.shape[1]))
        grad_predictions = np.zeros_like(predictions)
        ids_by_level = (targets, noise), (
            self.class_of[targets].astype(np.int64),
            self.class_of[noise].astype(np.int64),
        )
        for table, grad_table, (target_ids, noise_ids) in zip(
            output_tables, grad_outputs, ids_by_level, strict=True
        ):
            target_embeddings = table.take(target_ids, axis=0)
            noise_embeddings = table.take(noise_ids, axis=0)
            grad_target_logits = sigmoid(
                log_num_noise - np.einsum("ij,ij->i", predictions, target_embeddings)
            )[:, None]
            grad_noise_logits = -sigmoid(
                grouped_predictions @ noise_embeddings.transpose(0, 2, 1)
                - log_num_noise
            )
            grad_predictions += grad_target_logits * target_embeddings
            grad_predictions += (grad_noise_logits @ noise_embeddings).reshape(
                -1, self.width
            )
            _scatter_add_rows(grad_table, target_ids, grad_target_logits * predictions)
            _scatter_add_rows(
                grad_table,
                noise_ids,
                grad_noise_logits.transpose(0, 2, 1) @ grouped_predictions,
            )
        grad_predictions[pad_indices] = grad_predictions[:, -1] = 0
        grad_embeddings = np.zeros_like(embeddings)
        for position in range(self.context):
            window = slice(position, position + len(predictions))
            grad_positions[position] = embeddings[window].T @ grad_predictions
            grad_embeddings[window] += grad_predictions @ position_matrices[position].T
        _scatter_add_rows(grad_inputs, stream, grad_embeddings)
        return gradient

    def _minibatches(self, streams: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield minibatches of whole noise groups, each prefixed with its context, regardless of stream boundaries."""
        buffer = np.zeros(0, np.int64)
        tokens_seen = 0
        batch_size = _SMALLEST_STEP
        for stream in streams:
            buffer = np.concatenate([buffer, stream])
            while len(buffer) >= self.context + batch_size:
                yield buffer[: self.context + batch_size]
                buffer = buffer[batch_size:]
                tokens_seen = tokens_seen + batch_size
                batch_size = (
                    min(max(tokens_seen // 32, _SMALLEST_STEP), _LARGEST_STEP)
                    // NOISE_GROUP_SIZE
                    * NOISE_GROUP_SIZE
                )
        if len(buffer) > self.context:
            yield np.append(
                buffer,
                np.full(-(len(buffer) - self.context) % NOISE_GROUP_SIZE, self.start),
            )

    def train(self, streams: Iterable[np.ndarray]) -> int:
        """Train for one epoch with AdaGrad and return the number of tokens processed."""
        rng, tokens_seen = np.random.default_rng(0), 0
        noise_table = np.searchsorted(
            np.cumsum(self.priors[0]),
            (np.arange(_NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE,
        )
        self.parameters, squared_grad_sum = self.parameters.copy(), np.ones_like(
            self.parameters
        )
        for batch in self._minibatches(streams):
            num_groups = (len(batch) - self.context) // NOISE_GROUP_SIZE
            gradient = self.gradient(
                batch,
                noise_table[
                    rng.integers(_NOISE_TABLE_SIZE, size=(num_groups, NOISE_SAMPLES))
                ],
            )
            squared_grad_sum += gradient * gradient
            gradient *= np.float32(LEARNING_RATE) / np.sqrt(squared_grad_sum)
            self.parameters += gradient
            tokens_seen += num_groups * NOISE_GROUP_SIZE
        return tokens_seen

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of every token in the stream except `start`."""
        token_embeddings, class_embeddings = (
            table.copy() for table in self._tables(self.parameters)[2:]
        )
        token_embeddings[:, -1] += np.log(self.priors[0])
        class_embeddings[:, -1] += np.log(self.priors[1])
        results = []
        for batch_start in range(0, len(stream) - self.context, _SCORING_BATCH_TOKENS):
            batch = stream[
                batch_start : batch_start + _SCORING_BATCH_TOKENS + self.context
            ]
            non_pad = np.flatnonzero(batch[self.context :] != self.start)
            order = np.argsort(
                self.class_of[batch[non_pad + self.context]], kind="stable"
            )
            predictions = self._predict(batch)[1].take(non_pad[order], axis=0)
            targets = batch[non_pad[order] + self.context]
            log_probs = _log_softmax_at(
                class_embeddings, predictions, self.class_of[targets]
            ).astype(np.float64)
            bounds = lengths_to_offsets(np.bincount(self.class_of[targets]))
            for class_id in np.flatnonzero(np.diff(bounds)):
                rows, (first_id, end_id) = (
                    slice(*bounds[class_id : class_id + 2]),
                    self.class_offsets[class_id : class_id + 2],
                )
                log_probs[rows] += _log_softmax_at(
                    token_embeddings[first_id:end_id],
                    predictions[rows],
                    targets[rows] - first_id,
                )
            results.append(np.empty_like(log_probs))
            results[-1][order] = log_probs
        return np.concatenate(results)
