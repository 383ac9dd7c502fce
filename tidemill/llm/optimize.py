"""Limited-memory BFGS (L-BFGS) for fitting small models on a bounded sample."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
    max_steps: int = 1000,
) -> np.ndarray:
    """Minimize a strictly convex ``objective``, which returns its value and gradient, starting from zeros.

    Stops once the relative decrease in value is at most ``tolerance``, and warns if ``max_steps`` is reached first.
    """
    params = np.zeros(n_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[
            0
        ] > value + 1e-4 * gradient @ step and step.any():
            step /= 2
        params += step
        if value - trial[0] <= tolerance * abs(value):
            return params
        history.append((step, trial[1] - gradient))
        value, gradient = trial
    warnings.warn(
        f"the fit did not converge in {max_steps} steps", RuntimeWarning, stacklevel=2
    )
    return params


def fit_logistic_regression(
    features: np.ndarray, l2: float, offset: np.ndarray | float = 0.0
) -> np.ndarray:
    """Fit weights by L2-regularized logistic loss, where margins ``offset + features @ weights`` should be positive."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = offset + features @ weights
        return (
            np.logaddexp(0, -margins).sum() + l2 * weights @ weights / 2,
            l2 * weights - logistic(-margins) @ features,
        )

    return minimize(loss, features.shape[1], tolerance=1e-9)


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
