"""Sparse multinomial logistic regression trained with FTRL, with temperature scaling.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crashlens.llm.batches import softmax

_TEMPERATURES = np.geomspace(1 / 32, 32, 201)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        products = (self.values * column[self.columns] for column in weights.T)
        return np.stack(
            [np.bincount(self.rows, p, self.n_rows) for p in products], axis=1
        )

    def transposed(self, n_columns: int) -> SparseRows:
        """Return the transpose of this matrix."""
        return SparseRows(n_columns, self.columns, self.rows, self.values)


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate and elastic net hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1


class FtrlOptimizer:
    """FTRL-Proximal optimizer. Sparse weights are derived on demand from its accumulators."""

    def __init__(self, n_features: int, n_classes: int, settings: FtrlSettings):
        self.settings = settings
        self.pulls = np.zeros((n_features, n_classes), np.float32)
        self.squares = np.zeros((n_features, n_classes), np.float32)

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative linearised loss plus L1 and L2 penalties."""
        settings, z = self.settings, self.pulls[features]
        curvature = (
            settings.beta + np.sqrt(self.squares[features])
        ) / settings.alpha + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / curvature

    def active_features(self) -> np.ndarray:
        """Return the indices of features with a nonzero weight for at least one class."""
        return np.flatnonzero((np.abs(self.pulls) > self.settings.l1).any(axis=1))

    def step(self, batch: SparseRows, labels: np.ndarray) -> None:
        """Run one minibatch update, changing only the features present in the batch."""
        features, columns = np.unique(batch.columns, return_inverse=True)
        compact_batch = SparseRows(batch.n_rows, batch.rows, columns, batch.values)
        weights = self.weights(features)
        errors = softmax(compact_batch.times(weights))
        errors[np.arange(batch.n_rows), labels] -= 1
        gradient = compact_batch.transposed(len(features)).times(errors)

        old_sum_squares = self.squares[features]
        new_sum_squares = old_sum_squares + np.square(gradient)
        sigma = (
            np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares)
        ) / self.settings.alpha
        self.pulls[features] += gradient - sigma * weights
        self.squares[features] = new_sum_squares


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises cross-entropy on held-out rows.

    Targets are smoothed as in Platt scaling, so a perfectly classified set does not push the
    probabilities to 0 and 1. Returns 1 for empty input.
    """
    n_rows, n_classes = logits.shape
    if n_rows == 0:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1) / (n_rows + n_classes)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
