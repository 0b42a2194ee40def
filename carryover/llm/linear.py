"""A logistic scorer over hashed n-gram features, trained on a bounded sample in memory."""

from __future__ import annotations

import numpy as np

_STEP, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def ngram_buckets(text: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """The hash bucket (below 2**bits) of every run of bytes whose length is one of the rising ``sizes``."""
    codes = text.astype(np.uint32)
    value = np.zeros(len(text), np.uint32)
    found = []
    for size in range(1, min(sizes[-1], len(text)) + 1):
        value = value[:len(text) - size + 1] * _STEP
        value += codes[size - 1:]
        if size in sizes:
            found.append((value ^ (value >> np.uint32(15))) * _SPREAD >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, n_features: int,
                 penalty: float = 1e-4, n_steps: int = 300, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and intercept for sparse ``rows`` of (feature numbers, values); targets may be soft (0 to 1).

    Plain full-batch Adam steps on the mean log loss with an L2 penalty.
    """
    doc = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    feature = np.concatenate([r[0] for r in rows]) if rows else np.empty(0, np.int64)
    value = np.concatenate([r[1] for r in rows]) if rows else np.empty(0)
    weights = np.zeros(n_features + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, n_steps + 1 if len(rows) else 1):
        margin = np.bincount(doc, weights[feature] * value, minlength=len(rows)) + weights[-1]
        error = (sigmoid(margin) - target) / len(rows)
        slope = np.append(np.bincount(feature, error[doc] * value, minlength=n_features), error.sum())
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])
