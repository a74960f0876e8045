"""Train a classifier from noisy labeler votes. Both fitting steps need only the count of each distinct pattern."""

from __future__ import annotations

import numpy as np

from tallywave.ml.arrays import sigmoid

_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 20
_MAX_ITERATIONS = 500


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation (Dawid and Skene, 1979).

    `votes` has one row per pattern and one column per labeler: 1 (positive), -1 (negative) or 0 (abstain).
    Labelers are assumed to make independent errors and to be no worse than chance. A labeler whose votes never
    overlap with another's keeps its prior reliability.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        p_positive = posterior(votes, reliabilities)[:, None]
        n_correct = (
            counts @ (p_positive * (votes > 0) + (1 - p_positive) * (votes < 0))
            + _PRIOR_VOTES * _PRIOR_RELIABILITY
        )
        previous = reliabilities
        reliabilities = np.clip(
            n_correct / (counts @ np.abs(votes) + _PRIOR_VOTES), 0.5, 0.99
        )
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of a positive label, assuming a uniform class prior."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_soft_label_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float = 0.02
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - targets)) + penalty * weights
        hessian = (
            features.T * (counts * predictions * (1 - predictions))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights
