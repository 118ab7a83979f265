"""A logistic model over sparse yes-or-no features, fitted on one machine from a bounded sample."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int, seen: int = 5, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias. Row ``i`` has the features ``features[starts[i]:starts[i + 1]]``.

    Only features held by ``seen`` rows or more and clearly tied to the label take part (by a
    test of two proportions at five standard deviations), which keeps rare words out.
    """
    rows = np.repeat(np.arange(len(labels)), np.diff(starts))
    held = np.bincount(features, minlength=size)
    hits = np.bincount(features, labels[rows], size)
    rate = labels.mean()
    tied = np.abs(hits - held * rate) > 5 * np.sqrt(np.maximum(held * rate * (1 - rate), 1e-9))
    keep = (tied & (held >= seen))[features]
    features, rows = features[keep], rows[keep]
    weights, bias = np.zeros(size), float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))
    speed, base_speed = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        logit = bias + np.bincount(rows, weights[features], len(labels))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        slope = np.bincount(features, error[rows], size) + 0.5 * weights
        speed, base_speed = speed + slope**2, base_speed + error.sum() ** 2
        weights -= 0.7 * slope / np.sqrt(speed)
        bias -= 0.7 * error.sum() / np.sqrt(base_speed)
    return weights, bias


def scores(weights: np.ndarray, bias: float, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The probability of the label for each row."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    logit = bias + np.bincount(rows, weights[features], len(starts) - 1)
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
