"""Gradient descent optimiser used to train the two classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from types import EllipsisType

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero over ``steps``. Updates weights in place."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int) -> None:
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self.rate, self.steps, self.taken = rate, steps, 0

    def step(
        self, gradients: Sequence[np.ndarray], rows: np.ndarray | EllipsisType = ...
    ) -> None:
        """Apply one update. If ``rows`` is given, the gradients cover only those rows and the rest are unchanged."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.999**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients
        ):
            first_moment[rows] = m = 0.9 * first_moment[rows] + 0.1 * gradient
            second_moment[rows] = v = 0.999 * second_moment[rows] + 0.001 * gradient**2
            param[rows] -= step_size * m / (np.sqrt(v) + 1e-6)
