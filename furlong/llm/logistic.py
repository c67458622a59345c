"""Logistic regression on sparse features with probabilistic labels, for samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-8


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose of the matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights by Newton's method, minimising cross-entropy with per-weight L2 penalties."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + penalties @ weights**2 / 2
        )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        weighted_product = probs * (1 - probs) * features.times(direction)
        return features.transposed().times(weighted_product) + penalties * direction

    weights = np.zeros(features.shape[1])
    while True:
        probs, prev_loss = sigmoid(features.times(weights)), compute_loss(weights)
        gradient = features.transposed().times(probs - labels) + penalties * weights
        step = _conjugate_gradients(apply_hessian, gradient)
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - compute_loss(weights) <= TOLERANCE * (1 + prev_loss):
            return weights


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > TOLERANCE * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
