"""A classifier chain (Read et al., 2011) of sparse logistic models, fitted on a bounded sample.

Each model takes the text's features and the predicted probabilities of all earlier categories.
Training uses out-of-fold predictions for these, so that later models learn how reliable they are
on unseen text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 0.1
_NEWTON_STEPS = 12
_SOLVER_STEPS = 20


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix of ``height`` texts by ``width`` features, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int
    width: int

    def logits(self, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, where X is this matrix with the ``dense`` columns appended."""
        sparse = np.bincount(self.rows, weights[self.columns], self.height)
        return sparse + (dense * weights[self.width :]).sum(axis=1)

    def sums(self, dense: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values``, where X is this matrix with the ``dense`` columns appended."""
        sparse = np.bincount(self.columns, values[self.rows], self.width)
        return np.concatenate([sparse, np.einsum("r,rc->c", values, dense)])


def fit_chain(
    features: SparseBinaryMatrix, labels: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one weight vector per column of ``labels``, in order. NaN marks a missing label."""
    dense, chain = np.ones((features.height, 1)), []
    for targets in labels.T:
        chain.append(fit_logistic(features, dense, targets))
        if len(chain) < labels.shape[1]:
            dense = np.column_stack(
                [dense, predict_out_of_fold(features, dense, targets, folds)]
            )
    return chain


def predict_chain_probabilities(
    features: SparseBinaryMatrix, chain: list[np.ndarray]
) -> np.ndarray:
    """Return one column of predicted probabilities for each model in the chain."""
    dense = np.ones((features.height, 1))
    for weights in chain:
        dense = np.column_stack([dense, _sigmoid(features.logits(dense, weights))])
    return dense[:, 1:]


def predict_out_of_fold(
    features: SparseBinaryMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each text's probability using a model fitted without the labels of its fold."""
    probabilities = np.zeros(features.height)
    for fold in np.unique(folds):
        weights = fit_logistic(features, dense, np.where(folds == fold, np.nan, labels))
        probabilities[folds == fold] = _sigmoid(features.logits(dense, weights))[
            folds == fold
        ]
    return probabilities


def fit_logistic(
    features: SparseBinaryMatrix, dense: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, with conjugate gradients for each step."""
    is_labelled, labels = ~np.isnan(labels), np.nan_to_num(labels)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.logits(dense, weights)
        return (
            (np.logaddexp(0, logits) - labels * logits) * is_labelled
        ).sum() + _ridge_penalty(weights)

    weights = np.zeros(features.width + dense.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features.logits(dense, weights))
        gradient = (
            features.sums(dense, (probs - labels) * is_labelled) + _L2_PENALTY * weights
        )
        step = _solve_conjugate_gradient(
            features, dense, probs * (1 - probs) * is_labelled, -gradient
        )
        if -gradient @ step < 1e-2:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def _solve_conjugate_gradient(
    features: SparseBinaryMatrix,
    dense: np.ndarray,
    curvature: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    diagonal = features.sums(dense**2, curvature) + _L2_PENALTY
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_SOLVER_STEPS):
        if sq_norm <= 1e-3 * initial_sq_norm:
            break
        hessian_product = (
            features.sums(dense, curvature * features.logits(dense, direction))
            + _L2_PENALTY * direction
        )
        step_size = sq_norm / (direction @ hessian_product)
        solution += step_size * direction
        residual -= step_size * hessian_product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _ridge_penalty(weights: np.ndarray) -> float:
    return _L2_PENALTY * (weights @ weights) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
