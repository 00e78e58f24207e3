"""Logistic regression on a bounded sample of sparse feature vectors."""

from dataclasses import dataclass

import numpy as np

_NUM_STEPS = 300


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix with ``count`` rows in coordinate (COO) format. Duplicate entries are summed."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def with_column(self, column: int, values: np.ndarray | float) -> "SparseRows":
        """Return a copy with an additional entry at ``column`` in every row."""
        return SparseRows(
            self.count,
            np.append(self.rows, np.arange(self.count)),
            np.append(self.columns, np.full(self.count, column)),
            np.append(self.values, np.broadcast_to(values, self.count)),
        )


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    prior: np.ndarray,
    ridge: np.ndarray | float,
    lasso: np.ndarray | float = 0.0,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Fit logistic regression weights with projected Adam. ``targets`` may be soft labels.

    Args:
        prior: Initial weights. The L2 penalty ``ridge`` shrinks towards these, so features absent
            from the sample retain their prior weight.
        lasso: L1 penalty strength. Only valid for weights constrained to be non-negative.
        lowest: Lower bound on the weights.
    """
    weights = prior.astype(float)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(_NUM_STEPS):
        errors = sigmoid(features.times(weights)) - targets
        gradient = np.bincount(
            features.columns, features.values * errors[features.rows], len(prior)
        )
        gradient = gradient + ridge * (weights - prior) + lasso
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / _NUM_STEPS)
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6),
            lowest,
        )
    return weights
