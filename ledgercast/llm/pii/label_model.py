"""Label model that estimates each labeler's accuracy from agreement between labelers, without ground truth.

Labeler errors are assumed independent, with one error rate per labeler (Dawid and Skene, 1979; Ratner et al., 2016).
"""

import numpy as np

PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
# Assume every labeler is better than chance but not perfect.
ACCURACY_RANGE = (0.6, 0.99)
# The log odds of a candidate on which all labelers abstain.
ALL_ABSTAIN_LOG_ODDS = -2.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def vote_weights(accuracies: np.ndarray) -> np.ndarray:
    return np.log(accuracies / (1 - accuracies))


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each candidate is PII, given its row of votes."""
    return sigmoid(
        np.where(
            votes.any(axis=1), votes @ vote_weights(accuracies), ALL_ABSTAIN_LOG_ODDS
        )
    )


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximization over distinct vote patterns and their counts.

    A single vote carries no information about accuracy, so only candidates with at least two votes are used.
    """
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
    for _ in range(max_iterations):
        posteriors = compute_posteriors(patterns, accuracies)[:, None]
        expected_correct = counts @ (
            (patterns > 0) * posteriors + (patterns < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimate, *ACCURACY_RANGE)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-7):
            break
    return accuracies
