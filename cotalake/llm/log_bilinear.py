"""A log-bilinear trigram language model over a fixed vocabulary.

Trained with noise-contrastive estimation (NCE), following Mnih and Teh, "A fast and simple
algorithm for training neural probabilistic language models", 2012. The model is

    P(w | u, v) = noise(w) * exp((r(v) @ C1 + r(u) @ C2) . q(w) + b(w)) / Z(u, v)

so it starts as the unigram distribution ``noise`` and learns a context-dependent adjustment.
In the code, ``far`` and ``near`` refer to the context symbols ``u`` and ``v``.
"""

from __future__ import annotations

import numpy as np

from cotalake.llm.arrays import sigmoid

NOISE_SAMPLES = 16
# Examples in a group share noise samples. Each batch produces one gradient update.
GROUP_SIZE = 128
BATCH_SIZE = 32 * GROUP_SIZE
NORMALISER_ROWS = 512


class LogBilinear:
    """A model whose weights are views into one flat array, so models can be summed and averaged."""

    def __init__(
        self, noise: np.ndarray, dimensions: int, weights: np.ndarray | None = None
    ) -> None:
        table_size = len(noise) * dimensions
        matrix_size = dimensions * dimensions
        if weights is None:
            weights = np.zeros(2 * table_size + 2 * matrix_size + len(noise))
        self.noise = noise
        self.dimensions = dimensions
        self.weights = weights.astype(np.float32)
        views = np.split(
            self.weights, np.cumsum([table_size, table_size, matrix_size, matrix_size])
        )
        self.inputs, self.outputs, self.near, self.far = (
            view.reshape(-1, dimensions) for view in views[:4]
        )
        self.biases = views[4]

    def __reduce__(self) -> tuple:
        return type(self), (self.noise, self.dimensions, self.weights)

    @classmethod
    def untrained(cls, noise: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        """Initialise a model that predicts exactly the ``noise`` distribution."""
        model = cls(noise, dimensions)
        model.inputs[:] = np.random.default_rng(seed).normal(0, 0.1, model.inputs.shape)
        model.near[:], model.far[:] = np.eye(dimensions), np.eye(dimensions) / 2
        return model

    def with_weights(self, weights: np.ndarray | None) -> LogBilinear:
        """Return a model of the same shape with a copy of ``weights``, or zeros if ``None``."""
        return type(self)(self.noise, self.dimensions, weights)

    def gradient(self, trigrams: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed NCE loss, in the same flat layout as the weights.

        ``trigrams`` has rows for the far, near and target symbols. Its columns are split into
        equal groups, one per row of noise symbols in ``samples``.
        """
        far, near, targets = trigrams
        far_inputs = self.inputs.take(far, 0)
        near_inputs = self.inputs.take(near, 0)
        context = near_inputs @ self.near + far_inputs @ self.far
        grouped_context = context.reshape(len(samples), -1, self.dimensions)
        positives = self.outputs.take(targets, 0)
        negatives = self.outputs.take(samples, 0)
        biases = self.biases - np.log(np.float32(samples.shape[1]))
        pos_grad = (
            sigmoid(np.einsum("ij,ij->i", context, positives) + biases[targets])[
                :, None
            ]
            - 1
        )
        neg_grad = sigmoid(negatives @ grouped_context.mT + biases[samples][:, :, None])
        context_grad = pos_grad * positives + (neg_grad.mT @ negatives).reshape(
            context.shape
        )

        grads = self.with_weights(None)
        grads.near[:], grads.far[:] = (
            near_inputs.T @ context_grad,
            far_inputs.T @ context_grad,
        )
        _scatter_add_rows(grads.inputs, near, context_grad @ self.near.T)
        _scatter_add_rows(grads.inputs, far, context_grad @ self.far.T)
        _scatter_add_rows(grads.outputs, targets, pos_grad * context)
        _scatter_add_rows(grads.outputs, samples.ravel(), neg_grad @ grouped_context)
        np.add.at(grads.biases, targets, pos_grad.ravel())
        np.add.at(grads.biases, samples.ravel(), neg_grad.sum(axis=2).ravel())
        return grads.weights

    def log_normalisers(self) -> np.ndarray:
        """Return ``log Z`` for every context, indexed by far and near symbol.

        Each term in the sum over the vocabulary factorises across the two context symbols, so all
        normalisers reduce to one matrix product, computed here in batches of rows.
        """
        far = self.inputs @ self.far @ self.outputs.T
        near = self.inputs @ self.near @ self.outputs.T
        near += self.biases + np.log(self.noise)
        far_max = _exponentiate_rows(far)
        near_max = _exponentiate_rows(near)
        for start in range(0, len(far), NORMALISER_ROWS):
            rows = slice(start, start + NORMALISER_ROWS)
            far[rows] = np.log(far[rows] @ near.T) + far_max[rows] + near_max.T
        return far

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target symbol's normalised probability."""
        far, near, targets = trigrams
        context = (
            self.inputs.take(near, 0) @ self.near + self.inputs.take(far, 0) @ self.far
        )
        scores = np.einsum("ij,ij->i", context, self.outputs.take(targets, 0))
        return (
            scores
            + (self.biases + np.log(self.noise))[targets]
            - log_normalisers[far, near]
        )


class Trainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(self, model: LogBilinear, rate: float, seed: list[int]) -> None:
        self.model = model.with_weights(model.weights)
        self.n_examples = 0
        self._rate = rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(model.weights)

    def learn(self, trigrams: np.ndarray) -> None:
        """Run one training pass, using strided mini-batches that each span the whole input."""
        n_steps = -(-trigrams.shape[1] // BATCH_SIZE)
        shape = n_steps, BATCH_SIZE // GROUP_SIZE, NOISE_SAMPLES
        noise_samples = self._random.choice(
            len(self.model.noise), shape, p=self.model.noise
        )
        for step, samples in enumerate(noise_samples):
            batch = trigrams[:, step::n_steps]
            n_groups = -(-batch.shape[1] // GROUP_SIZE)
            batch = batch.take(np.arange(n_groups * GROUP_SIZE), axis=1, mode="wrap")
            grads = self.model.gradient(batch, samples[:n_groups])
            self._squares += grads * grads
            self.model.weights -= self._rate * grads / np.sqrt(self._squares)
        self.n_examples += trigrams.shape[1]


def build_trigrams(symbols: np.ndarray, end: int) -> np.ndarray:
    """Return the far, near and target symbols of concatenated texts, each terminated by ``end``.

    ``end`` also pads the start of each text, so contexts never cross text boundaries.
    """
    padded = np.concatenate([[end, end], symbols])
    near = padded[1:-1]
    return np.array([np.where(near == end, end, padded[:-2]), near, padded[2:]])


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[rows]``, summing duplicates. NumPy is far faster on flat arrays."""
    flat_indices = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())


def _exponentiate_rows(scores: np.ndarray) -> np.ndarray:
    """Subtract each row's maximum, exponentiate in place and return the row maxima."""
    row_max = scores.max(axis=1, keepdims=True)
    scores -= row_max
    np.exp(scores, out=scores)
    return row_max
