"""Logistic regression for a small number of features."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Minimise the sample-weighted log loss plus `ridge` / 2 |w - prior|^2 using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = np.asarray(prior, float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + ridge * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
