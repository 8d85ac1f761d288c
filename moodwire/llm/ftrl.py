"""FTRL-Proximal logistic regression on sparse features (McMahan et al., KDD 2013)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(margin, float) / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal hyperparameters and update rule.

    The state array has one row per coordinate: the sum of adjusted gradients (``z`` in the paper) and the sum of
    squared gradients (``n``). The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``. A weight is exactly
    zero while ``abs(z) <= l1``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, grad_sq_sums = state.T
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, feature_ids: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one sparse example, given as unique feature indices and their values."""
        active_state = state.take(feature_ids, axis=0)
        weights = self.weights(active_state)
        gradient = (float(sigmoid((weights * values).sum())) - label) * values
        grad_sums, grad_sq_sums = active_state.T
        sigma = (
            np.sqrt(grad_sq_sums + gradient**2) - np.sqrt(grad_sq_sums)
        ) / self.alpha
        grad_sums += gradient - sigma * weights
        grad_sq_sums += gradient**2
        state[feature_ids] = active_state
