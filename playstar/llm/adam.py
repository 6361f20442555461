"""The Adam optimiser of Kingma and Ba, ICLR 2015."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimiser that updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step, given one gradient per parameter array."""
        self._steps += 1
        bias_correction = (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _BETA1) * (grad - first_moment)
            second_moment += (1 - _BETA2) * (grad * grad - second_moment)
            param -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
