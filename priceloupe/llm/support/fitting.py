"""Utilities for fitting small models on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, initial_params: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Minimise a smooth objective with L-BFGS. ``objective`` must return its value and gradient."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = _descent_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * np.vdot(step, gradient):
                break
            step = step / 2
        if not value - new_value > 1e-7 * max(abs(value), 1):
            break
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (
        np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta))
            * step
        )
    return direction


def log_sum_exp(scores: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the last axis, keeping that axis with length 1."""
    max_scores = scores.max(axis=-1, keepdims=True)
    return max_scores + np.log(np.exp(scores - max_scores).sum(axis=-1, keepdims=True))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the softmax cross-entropy loss and its gradient, given logits and class indices."""
    target_indices = np.arange(len(labels)), labels
    log_probabilities = logits - log_sum_exp(logits)
    gradient = np.exp(log_probabilities)
    gradient[target_indices] -= 1
    return -log_probabilities[target_indices].sum(), gradient


class IndicatorMatrix:
    """A sparse binary matrix built from each row's feature indices."""

    def __init__(self, features: Sequence[Sequence[int]], width: int):
        self.height, self.width = len(features), width
        self._rows = np.repeat(np.arange(self.height), [len(row) for row in features])
        self._columns = np.concatenate(
            [np.asarray(row, np.intp) for row in [[], *features]]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``weights``, which has one row per feature."""
        sums = [
            np.bincount(self._rows, column[self._columns], self.height)
            for column in weights.T
        ]
        return np.column_stack(sums)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transpose by ``values``, summing over the rows that have each feature."""
        sums = [
            np.bincount(self._columns, column[self._rows], self.width)
            for column in values.T
        ]
        return np.column_stack(sums)
