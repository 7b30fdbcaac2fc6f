"""Adam optimizer for the small models that are trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Weights = Sequence[np.ndarray]


def adam_optimize(
    initial_weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> list[np.ndarray]:
    """Run Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    weights = [param.copy() for param in initial_weights]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, (first_moment, second_moment), grad in zip(
            weights, moments, grad_fn(weights)
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
