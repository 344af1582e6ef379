"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A labelled sparse vector, stored as unique feature indices and their values."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """An FTRL optimiser with per-coordinate learning rates and an elastic-net penalty.

    A weight stays exactly 0 until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit one weight per feature and class. Training is deterministic."""
        grad_sums = np.zeros((n_features, n_classes), np.float32)
        sq_grad_sums = np.zeros_like(grad_sums)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                active_sums = grad_sums.take(features, 0)
                active_sq_sums = sq_grad_sums.take(features, 0)
                weights = self._leader(active_sums, active_sq_sums)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                sq_grad_sums[features] = updated_sq_sums = active_sq_sums + gradient**2
                sigma = (np.sqrt(updated_sq_sums) - np.sqrt(active_sq_sums)) / self.rate
                grad_sums[features] = active_sums + gradient - sigma * weights
        return self._leader(grad_sums, sq_grad_sums)

    def _leader(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        denominator = (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / denominator


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy on held-out logits (Guo et al., 2017).

    Labels are smoothed as if one more example had been misclassified. Otherwise perfect held-out
    accuracy would drive every probability to 0 or 1. The loss is convex in the inverse temperature,
    so the minimum is found by bisection on its derivative. Returns 1 if there are no examples.
    """
    if not len(labels):
        return 1.0
    label_smoothing = 1 / (len(labels) + 2)
    n_classes = logits.shape[1]
    targets = (
        np.eye(n_classes)[labels] * (1 - label_smoothing) + label_smoothing / n_classes
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        midpoint = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / midpoint) - targets) * logits).sum() > 0
        low, high = (midpoint, high) if is_overconfident else (low, midpoint)
    return (low * high) ** 0.5
