"""Samples of bounded size and logistic regression on sparse features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1_000_000


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of their key, or all if there are fewer.

    The same rows are chosen again when a task is repeated.
    """
    share = rows / max(1, df.count())
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASH_STEPS)) < share * HASH_STEPS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                 l1: float = 0.0, l2: float = 0.0, steps: int = 300, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias for soft labels (0 to 1), by adaptive gradient steps.

    Features come as (row, column, value) entries. ``l1`` sets weights without
    steady support to zero, ``l2`` keeps the others small.
    """
    count = max(1, len(labels))
    weights, squares = np.zeros(width), np.full(width, 1e-12)
    mean = min(max(float(np.mean(labels)) if len(labels) else 0.5, 1e-3), 1 - 1e-3)
    bias, bias_square = float(np.log(mean / (1 - mean))), 1e-12
    for _ in range(steps):
        error = sigmoid(np.bincount(rows, weights[columns] * values, count) + bias) - labels
        slope = np.bincount(columns, error[rows] * values, width) / count + l2 * weights
        squares += slope**2
        step = rate / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(0.0, np.abs(weights) - step * l1)
        bias_slope = float(error.sum()) / count
        bias_square += bias_slope**2
        bias -= rate * bias_slope / bias_square**0.5
    return weights, bias
