"""Cumulative-link ordinal regression on sparse features (McCullagh, JRSS B 42, 1980).

All grades share one weight vector: P(grade > k) = sigmoid(weights . features - thresholds[k]),
with thresholds increasing in k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playstar.llm.adam import Adam
from playstar.llm.arrays import sigmoid

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> CooMatrix:
        """Return the transpose of the matrix."""
        return CooMatrix(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with shared weights and one threshold per pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: CooMatrix) -> np.ndarray:
        """Return P(grade > k) for each row and threshold. Each row sums to its expected grade."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit(
    features: CooMatrix, grades: np.ndarray, l1_penalty: float = 0.02
) -> OrdinalModel:
    """Fit a model to grades 0, 1, 2, ... by maximising the L1-regularised log-likelihood.

    Weights are constrained to be non-negative, so padding a text with benign words cannot offset
    other features. Thresholds are parameterised as the first threshold followed by the log of each
    gap, which keeps them ordered.
    """
    n_thresholds = int(grades.max(initial=0))
    weights = np.zeros(features.shape[1])
    threshold_params = np.zeros(n_thresholds)
    optimiser = Adam([weights, threshold_params])
    for step in range(_TRAINING_STEPS if n_thresholds else 0):
        bounds = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
        scores = features.times(weights)
        p_at_least = sigmoid(scores - bounds[grades])
        p_above = sigmoid(scores - bounds[grades + 1])
        # Gradients of -ln L with respect to the two bounds, where L = p_at_least - p_above.
        gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 50.0))[grades]
        grad_lower = 1 - p_at_least + gap_term
        grad_upper = -p_above - gap_term
        grad_thresholds = (
            np.bincount(grades, grad_lower, n_thresholds + 1)[1:]
            + np.bincount(grades, grad_upper, n_thresholds + 1)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_threshold_params[1:] *= np.exp(threshold_params[1:])
        grad_weights = l1_penalty - features.transposed().times(grad_lower + grad_upper)
        optimiser.descend(
            [grad_weights, grad_threshold_params],
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return OrdinalModel(weights, _thresholds(threshold_params))


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )
