"""Logistic regression on binary features, trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each coordinate has two
accumulators: ``z``, its summed gradients minus a proximal term for its earlier weights, and ``n``, its summed
squared gradients. The weight is derived in closed form and is exactly 0 while ``z`` is within the L1 penalty.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(n))``, so rare features learn fast.

    The L1 penalty is ``l1 + l1_growth * sqrt(n)``. The gradients of an uninformative feature sum to about
    ``sqrt(n)`` by chance, so a fixed penalty alone would give every frequent feature a non-zero weight.
    """

    alpha: float = 4.0
    beta: float = 2.0
    l1: float = 2.0
    l1_growth: float = 0.5
    l2: float = 0.01

    def __post_init__(self) -> None:
        if min(self.alpha, self.beta) <= 0 or min(self.l1, self.l1_growth, self.l2) < 0:
            raise ValueError(
                "alpha and beta must be positive, and no penalty may be negative"
            )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. The first coordinate is the intercept, which has no L1 penalty."""
        sqrt_n = np.sqrt(n)
        thresholded = np.maximum(np.abs(z) - self.l1 - self.l1_growth * sqrt_n, 0)
        thresholded[0] = abs(z[0])
        return -np.copysign(thresholded, z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, examples: Iterable[tuple[np.ndarray, int]]
    ) -> None:
        """Update the accumulators in place, one example at a time. Each is (distinct indices with 0 first, label)."""
        for indices, label in examples:
            active_z, active_n = z[indices], n[indices]
            weights = self.weights(active_z, active_n)
            gradient = sigmoid(weights.sum()) - label
            updated_n = active_n + gradient**2
            z[indices] = (
                active_z
                + gradient
                - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
            )
            n[indices] = updated_n


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities. Numerically stable for any magnitude."""
    return np.exp(-np.logaddexp(0, -log_odds))
