"""Logistic regression for scoring a text from a few features derived from its marginals."""

import numpy as np


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method. A small L2 penalty keeps the weights finite on separable data."""
    weights = np.zeros(features.shape[1])
    ridge = 0.01 * np.eye(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        weights += np.linalg.solve(
            hessian, (labels - probs) @ features - ridge @ weights
        )
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
