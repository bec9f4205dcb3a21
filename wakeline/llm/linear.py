"""Logistic regression on a bounded sample of sparse rows."""

from collections import deque
from collections.abc import Callable

import numpy as np

from wakeline.llm.arrays import row_sums

_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    columns: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its weights and bias. Targets may be probabilities.

    Features are in CSR format: row ``i`` has ``values[offsets[i]:offsets[i + 1]]`` in the matching ``columns``.
    The bias is only weakly regularised, which keeps it finite when all targets are the same.
    """
    columns, lengths = columns.astype(np.intp), np.diff(offsets)
    penalties = np.append(np.full(n_features, penalty), 1e-3)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = row_sums(params[columns] * values, offsets) + params[-1]
        errors = sigmoid(logits) - targets
        gradient = np.append(
            np.bincount(columns, np.repeat(errors, lengths) * values, n_features),
            errors.sum(),
        )
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum(penalties * params**2) / 2
        )
        return loss, gradient + penalties * params

    solution = _minimise(loss_and_gradient, np.zeros(n_features + 1))
    return solution[:-1], float(solution[-1])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex, non-negative objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1.0):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
