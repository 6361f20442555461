"""A log-bilinear next-symbol model, trained with noise-contrastive estimation (NCE).

Each context embedding is multiplied by a position-specific matrix, and the results are summed to
predict the next symbol's embedding. A symbol's score is the dot product of its target embedding
with that prediction, plus a bias. See Mnih and Teh, "A Fast and Simple Algorithm for Training
Neural Probabilistic Language Models", ICML 2012.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playstar.llm.adam import Adam
from playstar.llm.arrays import sigmoid, is_run_start

_NOISE_SAMPLES = 64
_MIN_STEPS = 150
_MAX_BATCH_SIZE = 2_048
_CONTEXTS_PER_BATCH = 1_024


class LogBilinear(NamedTuple):
    """Model parameters. Position matrices are stacked so a single matmul applies them all."""

    context_vectors: np.ndarray
    position_matrices: np.ndarray
    target_vectors: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(cls, unigram: np.ndarray, context: int, dimensions: int) -> LogBilinear:
        """Initialise a model that predicts the unigram distribution for every context."""
        rng = np.random.default_rng(0)
        input_dim = context * dimensions
        parameters = (
            rng.normal(0, 0.3, (len(unigram), dimensions)),
            rng.normal(0, input_dim**-0.5, (input_dim, dimensions)),
            np.zeros((len(unigram), dimensions)),
            np.log(unigram),
        )
        return cls(*(array.astype(np.float32) for array in parameters))

    @property
    def context(self) -> int:
        """The number of preceding symbols in the context window."""
        return len(self.position_matrices) // self.context_vectors.shape[1]

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.concatenate([array.ravel() for array in self])

    def with_flat(self, vector: np.ndarray) -> LogBilinear:
        """Build a model of the same shape from a parameter vector produced by :meth:`flat`."""
        parts = np.split(
            vector.astype(np.float32), np.cumsum([array.size for array in self])[:-1]
        )
        return LogBilinear(
            *(part.reshape(array.shape) for part, array in zip(parts, self))
        )

    def log_distributions(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log-softmax over all next symbols for each row of context symbols."""
        scores = self._inputs(contexts) @ self.position_matrices @ self.target_vectors.T
        scores += self.biases
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return ln P of each n-gram's last symbol, normalising each distinct context only once."""
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        ngrams = self._symbols(unique_codes)
        is_new_context = is_run_start(unique_codes // len(self.biases))
        contexts = ngrams[is_new_context, :-1]
        context_ids = np.cumsum(is_new_context) - 1
        result = np.empty(len(unique_codes))
        for start in range(0, len(contexts), _CONTEXTS_PER_BATCH):
            log_probs = self.log_distributions(
                contexts[start : start + _CONTEXTS_PER_BATCH]
            )
            batch = slice(
                *np.searchsorted(context_ids, [start, start + _CONTEXTS_PER_BATCH])
            )
            result[batch] = log_probs[context_ids[batch] - start, ngrams[batch, -1]]
        return result[inverse]

    def trained(
        self,
        codes: np.ndarray,
        counts: np.ndarray,
        noise: np.ndarray,
        learning_rate: float,
        seed: int,
    ) -> LogBilinear:
        """Return a copy trained for one epoch on n-gram counts, with noise distribution ``noise``.

        Frequent n-grams are split into several weighted examples, so that none dominates a batch
        and a corpus with few distinct n-grams still gets enough training steps.
        """
        rng = np.random.default_rng(seed)
        max_count = min(
            2 * counts.mean(), max(1, counts.sum() / _MIN_STEPS / _NOISE_SAMPLES)
        )
        copies = np.ceil(counts / max_count).astype(np.int64)
        weights = (counts / copies / max_count).astype(np.float32)
        order = rng.permutation(np.repeat(np.arange(len(codes)), copies))
        n_steps = min(
            max(_MIN_STEPS, len(order) // _MAX_BATCH_SIZE),
            1 + len(order) // _NOISE_SAMPLES,
        )
        log_odds = np.log(_NOISE_SAMPLES * noise).astype(np.float32)

        model = self.with_flat(self.flat())
        optimiser = Adam(model)
        for batch in np.array_split(order, n_steps):
            negatives = rng.choice(len(noise), _NOISE_SAMPLES, p=noise)
            ngrams = self._symbols(codes[batch])
            optimiser.descend(
                model.gradients(ngrams, weights[batch], negatives, log_odds),
                learning_rate,
            )
        return model

    def gradients(
        self,
        ngrams: np.ndarray,
        weights: np.ndarray,
        negatives: np.ndarray,
        log_odds: np.ndarray,
    ) -> LogBilinear:
        """Return gradients of the NCE loss for true next symbols against the batch's negatives."""
        contexts, targets = ngrams[:, :-1], ngrams[:, -1]
        n_symbols, dimensions = self.context_vectors.shape
        inputs = self._inputs(contexts)
        predicted = inputs @ self.position_matrices
        logit_bias = self.biases - log_odds
        pos_vectors = self.target_vectors[targets]
        neg_vectors = self.target_vectors[negatives]

        grad_pos = (
            sigmoid(np.einsum("ij,ij->i", predicted, pos_vectors) + logit_bias[targets])
            - 1
        ) * weights
        grad_neg = (
            sigmoid(predicted @ neg_vectors.T + logit_bias[negatives])
            * weights[:, None]
        )
        grad_predicted = grad_pos[:, None] * pos_vectors + grad_neg @ neg_vectors
        grad_input = (grad_predicted @ self.position_matrices.T).reshape(-1, dimensions)
        grad_target = np.concatenate(
            [grad_pos[:, None] * predicted, grad_neg.T @ predicted]
        )
        scored_symbols = np.concatenate([targets, negatives])
        return LogBilinear(
            _scatter_add_rows(grad_input, contexts.ravel(), n_symbols),
            inputs.T @ grad_predicted,
            _scatter_add_rows(grad_target, scored_symbols, n_symbols),
            np.bincount(
                scored_symbols,
                np.concatenate([grad_pos, grad_neg.sum(axis=0)]),
                n_symbols,
            ),
        )

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return self.context_vectors[contexts].reshape(len(contexts), -1)

    def _symbols(self, codes: np.ndarray) -> np.ndarray:
        """Decode n-gram codes into symbols. Each symbol is one digit, with the target last."""
        return np.stack(
            np.unravel_index(codes, (len(self.biases),) * (self.context + 1)), axis=1
        )


def _scatter_add_rows(rows: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = (indices[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, rows.ravel(), size * width).reshape(size, width)
