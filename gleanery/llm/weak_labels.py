"""Weak supervision from labeler votes. Both estimators take one row per distinct pattern, along with its count."""

import numpy as np

# Prior probabilities that a labeler votes no, abstains or votes yes (columns) on a false or true span (rows).
_PRIOR_RELIABILITY = np.array([[0.43, 0.5, 0.07], [0.02, 0.5, 0.48]])
_CLASS_PRIORS = np.array([0.6, 0.4])
_PRIOR_WEIGHT = 20
_L2_REGULARIZATION = 0.05


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    is_known_positive: np.ndarray,
    max_steps: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Dawid-Skene (1979) expectation-maximisation on votes of -1, 0 or 1, indexed by [pattern, labeler].

    Returns the posterior probability that each pattern is true, and the reliabilities P(vote + 1 | truth) indexed by
    [labeler, truth, vote + 1]. ``is_known_positive`` marks patterns known to be true. The prior prevents label
    switching and dominates when the corpus has too few spans.
    """
    one_hot_votes = np.eye(3)[votes + 1]
    reliabilities = np.tile(_PRIOR_RELIABILITY, (votes.shape[1], 1, 1))
    class_probs = _CLASS_PRIORS
    for _ in range(max_steps):
        joint = class_probs * np.exp(
            np.einsum("plv,ltv->pt", one_hot_votes, np.log(reliabilities))
        )
        joint[is_known_positive, 0] = 0
        posterior = joint / joint.sum(axis=1, keepdims=True)
        expected_counts = posterior * counts[:, None]
        vote_counts = (
            np.einsum("plv,pt->ltv", one_hot_votes, expected_counts)
            + _PRIOR_WEIGHT * _PRIOR_RELIABILITY
        )
        prev_reliabilities = reliabilities
        reliabilities = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        class_probs = (expected_counts.sum(axis=0) + _PRIOR_WEIGHT * _CLASS_PRIORS) / (
            counts.sum() + _PRIOR_WEIGHT
        )
        if np.abs(reliabilities - prev_reliabilities).max() < 1e-6:
            break
    return posterior[:, 1], reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, max_steps: int = 50
) -> np.ndarray:
    """Fit a logistic regression to soft targets in [0, 1] using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(max_steps):
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = (
            features.T @ (counts * (predicted - targets)) + _L2_REGULARIZATION * weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _L2_REGULARIZATION * np.eye(len(weights)), gradient
        )
        weights -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights
