"""Gradient descent for small classifiers fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero, clipping weights at ``lower_bound``."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
        second_moment = (
            _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
        )
        rms = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-9
        update = (
            learning_rate
            * (1 - step / num_steps)
            * first_moment
            / (1 - _MEAN_DECAY**step)
            / rms
        )
        weights = np.maximum(weights - update, lower_bound)
    return weights
