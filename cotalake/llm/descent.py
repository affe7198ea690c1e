"""Gradient descent optimizer for the small linear classifiers."""

from collections.abc import Callable

import numpy as np

MOMENTUM = 0.9


def run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    rate: np.ndarray | float,
    steps: int,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run gradient descent with Nesterov momentum, using ``floor`` as each weight's lower bound."""
    weights = lookahead = initial_weights
    for _ in range(steps):
        prev_weights = weights
        weights = np.maximum(lookahead - rate * gradient_fn(lookahead), floor)
        lookahead = weights + MOMENTUM * (weights - prev_weights)
    return weights
