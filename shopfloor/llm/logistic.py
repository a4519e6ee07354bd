"""Logistic regression on a few features."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow for large negative numbers."""
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(features: np.ndarray, label: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method; the first feature is the intercept and is hardly penalised."""
    weights, keep = np.zeros(features.shape[1]), np.diag([1e-6] + [penalty] * (features.shape[1] - 1))
    for _ in range(steps):
        p = sigmoid(features @ weights)
        hessian = (features * (p * (1 - p))[:, None]).T @ features + keep
        weights = weights - np.linalg.solve(hessian, features.T @ (p - label) + keep @ weights)
    return weights
