"""Logistic regression on sparse binary features, for bounded training samples."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, sizes: np.ndarray, target: np.ndarray, n_features: int,
        l2: float = 1e-6, steps: int = 100, telling: float = 5.0, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and intercept by full-batch gradient steps scaled per feature (Adam).

    `features` lists the set features of all rows one after another, `sizes` their number per
    row (0 is allowed), `target` the probability that each row's label is 1. The same input
    gives the same weights. Without rows all weights are 0. A feature gets a weight only if its
    rows have the label at least `telling` standard deviations more or less often than all rows.
    """
    weights, bias = np.zeros(n_features), 0.0
    if not len(target):
        return weights, bias
    row = np.repeat(np.arange(len(sizes)), sizes)
    seen = np.bincount(features, minlength=n_features)
    share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    off = np.abs(np.bincount(features, target[row], n_features) - seen * share)
    used = (off >= telling * np.sqrt(np.maximum(seen, 1) * share * (1 - share)))[features]
    features, row = features[used], row[used]
    mean, spread = np.zeros(n_features + 1), np.zeros(n_features + 1)
    gradient = np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[features], len(sizes)) + bias
        error = (probability(score) - target) / len(target)
        gradient[:-1] = np.bincount(features, error[row], n_features) + l2 * weights
        gradient[-1] = error.sum()
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient ** 2 - spread)
        change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-6)
        change *= 1 - step / (steps + 1)
        weights -= change[:-1]
        bias -= change[-1]
    return weights, float(bias)


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))
