"""Bounded samples of labelled documents for fitting classifiers, and small logistic fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_ids(labels: DataFrame, label: str, learn_from: Column) -> DataFrame:
    """All ids with a label for which ``learn_from`` (over doc_id) holds, as ``doc_id`` and ``label``.
    Ids that are labelled more than once count as 1 if any label is."""
    return (labels.select("doc_id", F.col(label).cast("double").alias("label"))
            .filter(learn_from & F.col("doc_id").isNotNull() & F.col("label").isNotNull())
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn_from: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents for which ``learn_from`` (over doc_id) holds, as
    ``doc_id``, ``text`` and ``label``. The choice depends on a hash of doc_id alone. Only the chosen ids are
    joined, and ``rows`` bounds them, so they are broadcast and no text is shuffled."""
    chosen = labelled_ids(labels, label, learn_from).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fold(modulus: int) -> Column:
    """Remainder of the CRC-32 of doc_id written as text; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(-1))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression by Newton's method. Add a column of
    ones for an intercept."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + ridge * w
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
