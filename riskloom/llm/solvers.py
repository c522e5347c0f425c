"""Numerical optimisation helpers shared by the corpus models."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def adam(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise a loss with Adam, given ``gradient_fn(weights, step)`` (Kingma and Ba, ICLR 2015)."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(weights, step)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return weights


def fit_univariate_logistic(
    inputs: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit a logistic intercept and slope to counts by Newton's method, with a small L2 penalty."""
    design_matrix = np.column_stack([np.ones(len(inputs)), inputs])
    coefficients = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            trials * probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (successes - trials * probs) - l2_penalty * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients
