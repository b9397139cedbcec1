"""Weak supervision from the votes of noisy labeling functions (Ratner et al., 2016).

Both the label model and the classifier are fitted on distinct vote or feature patterns, weighted by
their counts in the full corpus, so training cost is independent of corpus size.
"""

import numpy as np

# Accuracy prior for each labeling function, as pseudo-counts: 16 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 16, 20
# Probability that an example is positive when every labeling function abstains.
NO_SUPPORT_PROBABILITY = 0.05
_ACCURACY_RANGE = 0.55, 0.999
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximization. Votes are 1, -1 or 0 (abstain).

    Assumes labeling functions make independent errors and are better than chance. A single vote
    carries no information about accuracy, so only patterns with at least two votes are used.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(_MAX_ITERATIONS):
        positive_probs = compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = weights @ (
            (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
        )
        new_accuracies = np.clip(
            (expected_correct + PRIOR_RIGHT) / (weights @ (votes != 0) + PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
        if np.abs(new_accuracies - accuracies).max() < _TOLERANCE:
            break
        accuracies = new_accuracies
    return accuracies


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each vote pattern."""
    return np.where(
        votes.any(axis=1),
        _sigmoid(votes @ np.log(accuracies / (1 - accuracies))),
        NO_SUPPORT_PROBABILITY,
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels using Newton's method, with L2 regularization toward `prior`."""
    weights = np.zeros(len(prior))
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
