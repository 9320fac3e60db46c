"""L2-regularized logistic regression on sparse examples within a single task."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
# Regularize the intercept just enough to keep it finite when all labels are equal.
_INTERCEPT_PENALTY = 0.01


def fit_logistic(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a sparse matrix in COO format with L-BFGS, returning `n_features` weights followed by the intercept."""
    penalties = np.append(np.full(n_features, l2_penalty), _INTERCEPT_PENALTY)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[-1] + np.bincount(
            row_idx, values * params[col_idx], len(labels)
        )
        residuals = np.exp(-np.logaddexp(0, -logits)) - labels
        gradient = (
            np.append(
                np.bincount(col_idx, values * residuals[row_idx], n_features),
                residuals.sum(),
            )
            + penalties * params
        )
        return (
            np.logaddexp(0, logits).sum() - logits @ labels + penalties @ params**2 / 2,
            gradient,
        )

    params, history = np.zeros(n_features + 1), deque(maxlen=10)
    loss, gradient = loss_and_gradient(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_two_loop(gradient, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_two_loop(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent (step, gradient difference) pairs (Nocedal, 1980)."""
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        gradient = gradient + (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
