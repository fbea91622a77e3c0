"""Linear classifiers on a bounded sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, by: Column, per_class: int, key: str) -> DataFrame:
    """At most ``per_class`` rows of each class, those with the smallest hashes of their key.

    They are chosen within many lanes of each class first, so that no task sorts a whole class.
    """
    rows = rows.withColumn("_class", by).where(F.col("_class").isNotNull()).withColumn("_lane", F.pmod(F.hash(key), F.lit(256)))
    for group in (["_class", "_lane"], ["_class"]):
        best = Window.partitionBy(*group).orderBy(F.xxhash64(key), key)
        rows = rows.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= per_class)
    return rows.drop("_rank", "_lane")


def _descend(x: np.ndarray, slope: Callable, smooth: float, ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on mean loss + ridge; slope(margin) is the loss's derivative."""
    x = np.ascontiguousarray(x, np.float32)
    n, d = x.shape
    w = v = np.zeros(d + 1, np.float32)
    top = np.ones(d, np.float32)
    for _ in range(10):  # power iteration: the largest eigenvalue of the second moments
        top = (x @ (top / np.linalg.norm(top))) @ x / n
    bound = smooth * 1.2 * (np.linalg.norm(top) + 1) + ridge
    for t in range(steps):
        g = (slope(x @ v[:d] + v[d]) / n).astype(np.float32)
        new = v - np.append(g @ x + ridge * v[:d], g.sum()) / np.float32(bound)
        v = new + np.float32(t / (t + 3)) * (new - w)
        w = new
    return w[:d], float(w[d])


def fit_svm(x: np.ndarray, side: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge); side is -1 or 1."""
    return _descend(x, lambda m: -2 * side * np.maximum(0, 1 - side * m), 2, ridge, steps)


def fit_logistic(x: np.ndarray, chance: np.ndarray, ridge: float = 1e-5, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model fitted to soft labels between 0 and 1."""
    return _descend(x, lambda m: sigmoid(m) - chance, 0.25, ridge, steps)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
