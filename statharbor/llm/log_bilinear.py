"""A log-bilinear language model in NumPy, with noise-contrastive estimation (NCE) and exact log-probabilities.

Each context embedding is multiplied by its position matrix, and the results are summed into a prediction vector. An
output's score is the dot product of its embedding with that vector, plus its bias and its log unigram probability.
"""

from dataclasses import dataclass

import numpy as np

NOISE_SAMPLES = 16
LEARNING_RATE = 0.1
_BATCH_TOKENS = 2048
# Number of tokens in a batch that share noise samples, so noise scores can be computed as matrix products.
_TOKENS_PER_NOISE_DRAW = 64
_SCORING_BATCH_SIZE = 256
# Scores are clipped to this value so that exp() does not overflow in float32.
_MAX_SCORE = np.float32(40)


@dataclass(frozen=True)
class NetworkShape:
    """Network sizes: the number of input units, output units, context positions and embedding dimensions."""

    inputs: int
    outputs: int
    context: int
    dimensions: int

    def matrices(self) -> list[tuple[int, int]]:
        """Return the shapes of the input embeddings, position matrices and output embeddings (bias column last)."""
        dim = self.dimensions
        return [(self.inputs, dim), (self.context * dim, dim), (self.outputs, dim + 1)]

    def initial_state(self) -> np.ndarray:
        """Return the weights followed by their AdaGrad accumulators, as one vector for averaging across replicas."""
        rng = np.random.default_rng(0)
        inputs, _, outputs = (
            0.05 * rng.standard_normal(shape) for shape in self.matrices()
        )
        positions = np.tile(np.eye(self.dimensions), (self.context, 1)) / self.context
        weights = np.concatenate([inputs.ravel(), positions.ravel(), outputs.ravel()])
        return np.concatenate([weights, np.full(len(weights), 0.1)]).astype(np.float32)


def _noise_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each sample is noise. Noise follows the unigram distribution, so that term cancels."""
    return NOISE_SAMPLES / (NOISE_SAMPLES + np.exp(np.minimum(scores, _MAX_SCORE)))


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Add the rows of `values` into a zero matrix of `shape` at `row_indices`, and return it flattened."""
    flat_indices = row_indices.reshape(-1, 1) * shape[1] + np.arange(shape[1])
    sums = np.zeros(shape[0] * shape[1], np.float32)
    np.add.at(sums, flat_indices.ravel(), values.ravel())
    return sums


class Network:
    """Matrix views of a state vector that training updates in place. `unigram_probs` is the prior over outputs."""

    def __init__(
        self, shape: NetworkShape, state: np.ndarray, unigram_probs: np.ndarray
    ):
        self._weights, self._squares = np.split(state, 2)
        parts = np.split(
            self._weights,
            np.cumsum([rows * columns for rows, columns in shape.matrices()[:-1]]),
        )
        self._inputs, self._positions, self._outputs = map(
            np.reshape, parts, shape.matrices()
        )
        self._shares = unigram_probs

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled pass of NCE training with AdaGrad. A few tokens are repeated to pad the last noise group."""
        order = np.resize(
            rng.permutation(len(targets)),
            len(targets) + -len(targets) % _TOKENS_PER_NOISE_DRAW,
        )
        for batch in np.split(order, range(_BATCH_TOKENS, len(order), _BATCH_TOKENS)):
            noise = rng.choice(
                len(self._shares),
                (len(batch) // _TOKENS_PER_NOISE_DRAW, NOISE_SAMPLES),
                p=self._shares,
            )
            gradient = self.gradient(
                contexts.take(batch, axis=0), targets[batch], noise
            )
            self._squares += gradient * gradient
            self._weights += LEARNING_RATE * gradient / np.sqrt(self._squares)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE objective. Each row of `noise` is shared by an equal-sized group of tokens."""
        context_vecs, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        target_vecs = self._outputs.take(targets, axis=0)
        noise_vecs = self._outputs.take(noise, axis=0)
        target_grad = _noise_posterior(np.einsum("ij,ij->i", predicted, target_vecs))[
            :, None
        ]
        noise_grad = _noise_posterior(grouped @ noise_vecs.transpose(0, 2, 1)) - 1
        prediction_grad = (
            target_grad * target_vecs
            + (noise_grad @ noise_vecs).reshape(target_vecs.shape)
        )[:, :-1]
        output_grad = np.append(
            target_grad * predicted, noise_grad.transpose(0, 2, 1) @ grouped
        )
        return np.concatenate(
            [
                _scatter_add_rows(
                    contexts, prediction_grad @ self._positions.T, self._inputs.shape
                ),
                (context_vecs.T @ prediction_grad).ravel(),
                _scatter_add_rows(
                    np.append(targets, noise), output_grad, self._outputs.shape
                ),
            ]
        )

    def log10_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each target given its context, normalized over all outputs."""
        ratios = np.empty(len(targets))
        for start in range(0, len(targets), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            predicted = self._predict(contexts[batch])[1]
            scores = np.einsum(
                "ij,ij->i", predicted, self._outputs.take(targets[batch], axis=0)
            )
            ratios[batch] = np.exp(
                scores.clip(-_MAX_SCORE, _MAX_SCORE)
            ) / self._normalisers(predicted)
        return np.log10(ratios * self._shares[targets])

    def _normalisers(self, predicted: np.ndarray) -> np.ndarray:
        """Return each prediction's softmax denominator. Clipping is skipped if the norms are too small to need it."""
        unigram_probs = self._shares.astype(np.float32)
        outputs = np.ascontiguousarray(self._outputs.T)
        score_bound = (
            np.linalg.norm(predicted, axis=1).max()
            * np.linalg.norm(outputs, axis=0).max()
        )
        sums = np.empty(len(predicted), np.float32)
        buffer = np.empty((_SCORING_BATCH_SIZE, len(unigram_probs)), np.float32)
        for start in range(0, len(predicted), _SCORING_BATCH_SIZE):
            block = predicted[start : start + _SCORING_BATCH_SIZE]
            scores = np.matmul(block, outputs, out=buffer[: len(block)])
            if score_bound > _MAX_SCORE:
                scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
            sums[start : start + len(block)] = (
                np.exp(scores, out=scores) @ unigram_probs
            )
        return sums

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the prediction vectors with a trailing 1 for the bias."""
        context_vecs = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self._outputs.shape[1]), np.float32)
        predicted[:, :-1] = context_vecs @ self._positions
        return context_vecs, predicted
