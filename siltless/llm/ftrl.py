"""FTRL-proximal logistic regression on sparse examples.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). The state has one
column per feature and two rows: ``z``, the adjusted sum of gradients, and ``n``, the sum of squared
gradients.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def logistic(margins):
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a per-feature learning rate of ``alpha / (beta + sqrt(n))``.

    A feature's weight is 0 unless |z| > ``l1``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        examples: Iterable[tuple[np.ndarray, int]],
        values: np.ndarray,
    ) -> np.ndarray:
        """Train for one pass over ``examples`` and return the updated state.

        Each example is a pair of distinct feature indices and a 0/1 label. ``values`` holds the
        value each feature takes when present.
        """
        new_state = state.copy()
        all_z, all_n = new_state
        for features, label in examples:
            z = all_z[features]
            n = all_n[features]
            x = values[features]
            weights = self.weights(z, n)
            gradient = (logistic((weights * x).sum()) - label) * x
            new_n = n + gradient**2
            all_z[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[features] = new_n
        return new_state
