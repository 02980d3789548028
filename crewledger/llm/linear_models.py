"""Linear models for in-memory samples. Each row of ``signed_features`` is an example times its label, 1 or -1."""

from __future__ import annotations

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_regression(signed_features: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the mean logistic loss plus an L2 penalty using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ weights).mean()
            + penalty / 2 * weights @ weights
        )

    num_samples, num_features = signed_features.shape
    weights = np.zeros(num_features)
    for _ in range(100):
        error_prob = logistic(-signed_features @ weights)
        gradient = penalty * weights - signed_features.T @ error_prob / num_samples
        hessian = (
            signed_features.T * (error_prob * (1 - error_prob))
        ) @ signed_features / num_samples + penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def fit_linear_svm(signed_features: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using the finite Newton method of Keerthi and DeCoste (2005)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + 2 * cost * np.square(np.maximum(0, 1 - signed_features @ weights)).sum()
        )

    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    for _ in range(50):
        support_vectors = signed_features[signed_features @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / (
            2 * cost
        )
        step = (
            np.linalg.solve(hessian, support_vectors.sum(axis=0, dtype=float)).astype(
                signed_features.dtype
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights
