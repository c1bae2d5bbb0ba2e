"""Numerical helpers shared by the small models."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
