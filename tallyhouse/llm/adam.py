"""The Adam optimiser (Kingma and Ba, 2015) for named NumPy arrays."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates `weights` in place. Gradients well below `epsilon` yield proportional updates."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], epsilon: float = 1e-8
    ) -> None:
        self._weights = weights
        self._floor = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            self._weights[name][...] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._floor)
            )
