"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_label`` documents of either label.

    Documents are taken in the order of a hash of their id, so the sample is the same on every
    run. Rows with a null id or label are left out; a null text counts as empty.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(F.col("doc_id").isNotNull())
    parts = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    # At most 2 x per_label ids, so the texts need no shuffle.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return [r.text or "" for r in rows], np.array([r.y for r in rows], float)


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    b = np.zeros(x.shape[1])
    penalty = ridge * np.r_[np.ones(x.shape[1] - 1), 1e-6] * weights.sum() / 10
    for _ in range(40):
        p = logistic(x @ b)
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, x.T @ (weights * (p - y)) + penalty * b)
        b -= step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
    return b


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
