"""Logistic regression on soft labels, for a few dense features and many hashed ones."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

HASHED_FEATURES = 2**18
DENSE_PENALTY, HASHED_PENALTY = 0.05, 2.0
MAX_STEPS, REMEMBERED_STEPS = 80, 8


@dataclass(frozen=True)
class Features:
    """A `dense` feature matrix plus sparse hashed features in COO format (`rows`, `columns`, `values`)."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. `weights` holds the hashed feature weights followed by the dense ones."""
        hashed_margins = np.bincount(
            self.rows, weights[self.columns] * self.values, len(self.dense)
        )
        return hashed_margins + (self.dense * weights[HASHED_FEATURES:]).sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit(features: Features, targets: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the L2-regularised cross-entropy against the probabilities in `targets`."""
    penalties = np.repeat(
        [HASHED_PENALTY, DENSE_PENALTY], [HASHED_FEATURES, features.dense.shape[1]]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        errors = sigmoid(margins) - targets
        hashed_gradient = np.bincount(
            features.columns, errors[features.rows] * features.values, HASHED_FEATURES
        )
        loss = (
            np.logaddexp(0, margins).sum()
            - targets @ margins
            + penalties @ weights**2 / 2
        )
        return (
            loss,
            np.concatenate([hashed_gradient, errors @ features.dense])
            + penalties * weights,
        )

    return _minimise_lbfgs(loss_and_gradient, np.zeros(len(penalties)))


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_and_gradient(point), deque(maxlen=REMEMBERED_STEPS)
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() < 1e-3:
            break
        step = _direction(gradient, history)
        while (trial := loss_and_gradient(point + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
