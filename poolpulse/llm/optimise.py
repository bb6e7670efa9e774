"""Numerical optimisation for small models with a few dozen weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex function with BFGS, starting from `x0`.

    `loss_fn` returns the loss and its gradient. Stops once a step's improvement is within
    `tolerance`.
    """
    x, (loss, grad) = x0, loss_fn(x0)
    identity = np.eye(len(x0))
    inv_hessian = identity / max(1.0, np.linalg.norm(grad)) ** 0.5
    while True:
        step = -inv_hessian @ grad
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        if not loss - trial[0] > tolerance * max(1.0, abs(loss)):
            return x + step
        grad_delta = trial[1] - grad
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        x, (loss, grad) = x + step, trial


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
