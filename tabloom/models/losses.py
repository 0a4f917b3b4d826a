"""Vectorised training losses and their derivatives, computed on batches of rows.

`tabloom.functions.losses` provides the same losses as column expressions for scored DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tabloom.models.shards import Shard

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]
MarginLoss = Callable[[np.ndarray, np.ndarray], Derivatives]


def logistic(margins: np.ndarray, labels: np.ndarray) -> Derivatives:
    """Return per-row log loss and its first and second derivatives with respect to the margin."""
    signs = 2.0 * labels - 1.0
    losses = np.logaddexp(0.0, -signs * margins)
    error_probs = -np.expm1(-losses)
    return losses, -signs * error_probs, error_probs * (1.0 - error_probs)


def squared_hinge(margins: np.ndarray, labels: np.ndarray) -> Derivatives:
    """Return per-row squared hinge loss and its first and second derivatives.

    The loss is ``max(0, 1 - y * margin) ** 2``, where y is -1 or +1.
    """
    signs = 2.0 * labels - 1.0
    hinge = np.maximum(1.0 - signs * margins, 0.0)
    return hinge**2, -2.0 * signs * hinge, 2.0 * (hinge > 0)


def linear_terms(
    loss_fn: MarginLoss,
    class_weights: np.ndarray,
    coefficients: np.ndarray,
    shard: Shard,
    diagonal_only: bool,
) -> Derivatives:
    """Return a shard's total loss, gradient and Hessian. The last coefficient is the intercept."""
    inputs = np.column_stack([shard.features, np.ones(len(shard.labels))])
    losses, row_grads, row_hessians = (
        np.array(loss_fn(inputs @ coefficients, shard.labels))
        * class_weights[shard.labels]
    )
    gradient = row_grads @ inputs
    inputs *= np.sqrt(row_hessians)[:, None]
    hessian = (
        np.einsum("ij,ij->j", inputs, inputs) if diagonal_only else inputs.T @ inputs
    )
    return losses.sum(), gradient, hessian


@dataclass(frozen=True)
class BinaryLoss:
    """Binary cross-entropy on one logit, with the positive class weighted by `positive_weight`."""

    positive_weight: float = 1.0

    def __call__(
        self, logits: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        losses, gradients, _ = logistic(logits[:, 0], labels)
        weights = np.where(labels == 1, self.positive_weight, 1.0)
        return weights * losses, (weights * gradients)[:, None]


@dataclass(frozen=True)
class FocalLoss:
    """Binary cross-entropy on one logit, scaled by ``alpha * (1 - p_true_class) ** gamma``."""

    alpha: float = 1.0
    gamma: float = 2.0

    def __call__(
        self, logits: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        losses, gradients, _ = logistic(logits[:, 0], labels)
        error_probs = np.abs(gradients)
        focal_weights = self.alpha * error_probs**self.gamma
        grad_factors = error_probs + self.gamma * (1.0 - error_probs) * losses
        return (
            focal_weights * losses,
            np.copysign(focal_weights * grad_factors, gradients)[:, None],
        )


@dataclass(frozen=True)
class SoftmaxLoss:
    """Softmax cross-entropy on one logit per class, with label smoothing set by `smoothing`."""

    smoothing: float = 0.0

    def __call__(
        self, logits: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shifted = logits - logits.max(axis=1, keepdims=True)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
        targets = np.full_like(logits, self.smoothing / logits.shape[1])
        targets[np.arange(len(labels)), labels] += 1.0 - self.smoothing
        return -(targets * log_probs).sum(axis=1), np.exp(log_probs) - targets


NetworkLoss = BinaryLoss | FocalLoss | SoftmaxLoss
