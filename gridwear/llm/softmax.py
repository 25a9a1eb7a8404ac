"""Multinomial logistic regression on sparse binary features, for samples of bounded size."""

from collections.abc import Sequence

import numpy as np

from gridwear.llm import ragged

NUM_ITERATIONS = 150
LEARNING_RATE = 0.6
L1_PENALTY = 2e-5


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax(
    rows: Sequence[Sequence[int]], targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit a mostly zero (n_features, n_classes) weight matrix using proximal AdaGrad.

    Each row is a non-empty list of active feature indices. Each target is a class distribution.
    """
    lengths = [len(row) for row in rows]
    feature_ids = np.concatenate(rows)
    row_starts = ragged.offsets_from_lengths(lengths)[:-1]
    order = np.argsort(feature_ids, kind="stable")
    active_features, feature_starts = np.unique(feature_ids[order], return_index=True)
    row_indices = ragged.owners(lengths)[order]

    weights = np.zeros((targets.shape[1], n_features), np.float32)
    squared_grad_sum = np.full(len(active_features), 1e-8)
    for _ in range(NUM_ITERATIONS):
        logits = np.add.reduceat(weights.take(feature_ids, axis=1), row_starts, axis=1)
        errors = np.ascontiguousarray(
            (softmax(logits.T) - targets).T / len(rows), np.float32
        )
        gradient = np.add.reduceat(
            errors.take(row_indices, axis=1), feature_starts, axis=1
        )
        squared_grad_sum += (gradient**2).max(axis=0)
        step_size = LEARNING_RATE / np.sqrt(squared_grad_sum)
        updated = weights[:, active_features] - step_size * gradient
        weights[:, active_features] = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * L1_PENALTY, 0
        )
    return weights.T.astype(float)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the softmax temperature that minimises log loss on held-out logits."""

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-12)).sum()

    return float(min(np.geomspace(0.25, 4, 33), key=log_loss))
