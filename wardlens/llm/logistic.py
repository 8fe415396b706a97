"""Logistic regression on hashed n-grams, with probabilities calibrated on held-out texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wardlens.llm.ngrams import (
    NgramBag,
    NgramHasher,
    NgramBatch,
    SampleLimits,
    fit_on_executor,
    sample_labelled_docs,
)

_FOLDS = 3
# Initial value of AdaGrad's accumulators, so that an n-gram seen once or twice gets a small weight.
_DAMPING = 1e-4
_INTERCEPT_RATE = 0.3
_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class QualityModel:
    """Logistic model whose per-bucket weights and intercept already include the calibration."""

    hasher: NgramHasher
    weights: np.ndarray
    intercept: float

    def probabilities(self, ngrams: NgramBatch) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(ngrams.mean_of(self.weights) + self.intercept)


def _fit_adagrad(
    bags: Sequence[NgramBag],
    labels: np.ndarray,
    train_indices: np.ndarray,
    size: int,
    rate: float,
) -> tuple[np.ndarray, float]:
    """Minimize the log loss with AdaGrad, taking one step per entry of ``train_indices``."""
    weights = np.zeros(size, np.float32)
    sum_squares = np.full(size, _DAMPING, np.float32)
    intercept, intercept_sum_squares = 0.0, 1.0
    for i in train_indices:
        buckets, frequencies = bags[i]
        buckets = buckets.astype(np.intp)
        active_weights = weights[buckets]
        error = float(sigmoid(active_weights @ frequencies + intercept) - labels[i])
        gradient = error * frequencies
        sum_squares[buckets] = active_sum_squares = sum_squares[buckets] + gradient**2
        weights[buckets] = active_weights - rate * gradient / np.sqrt(
            active_sum_squares
        )
        intercept_sum_squares += error**2
        intercept -= _INTERCEPT_RATE * error / intercept_sum_squares**0.5
    return weights, intercept


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and bias so that ``sigmoid(slope * margin + bias)`` estimates P(label = 1).

    Targets are smoothed as Platt proposed, so the fit is finite even if the classes are separable.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coef: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ coef) - targets * (design @ coef))

    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coef)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        coef = min((coef - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coef[0]), float(coef[1])


def _fit_calibrated(
    size: int, epochs: int, rate: float, bags: Sequence[NgramBag], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    weights = np.zeros(size, np.float32)
    intercept = 0.0
    margins = np.zeros(len(labels))
    negatives, positives = np.bincount(labels, minlength=2)
    if min(negatives, positives) < _FOLDS:
        return weights, np.log((positives + 1) / (negatives + 1))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    for fold in range(_FOLDS):
        train_indices = np.tile(np.flatnonzero(folds != fold), epochs)
        fold_weights, fold_intercept = _fit_adagrad(
            bags, labels, train_indices, size, rate
        )
        for i in np.flatnonzero(folds == fold):
            buckets, frequencies = bags[i]
            margins[i] = fold_weights[buckets] @ frequencies + fold_intercept
        weights = weights + fold_weights / _FOLDS
        intercept = intercept + fold_intercept / _FOLDS
    slope, bias = platt_scaling(margins, labels)
    return slope * weights, slope * intercept + bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    hasher: NgramHasher = NgramHasher(),
    epochs: int = 3,
    rate: float = 10.0,
) -> QualityModel:
    """Fit the model on a sample of the labelled documents, limited in size by ``bound``.

    The model averages the fits from three-fold cross-validation and is calibrated on their
    out-of-fold margins. If either class has fewer than three examples, it always predicts the
    smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    fit = partial(_fit_calibrated, hasher.buckets, epochs, rate)
    weights, intercept = fit_on_executor(
        sample_labelled_docs(docs, labels, label, bound), hasher, fit
    )
    return QualityModel(hasher, weights, float(intercept))
