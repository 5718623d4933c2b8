"""Training rows for the classifiers: labels, folds and a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training, a fixed fifth of all."""
    text = F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1))
    return F.crc32(text.cast("string")) % FOLDS == 0


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, most: int
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents.

    The rows are those with the lowest hash of doc_id among the labelled ones
    outside the held-out fold, so they don't depend on how the data is stored.
    Rows without a doc_id, label or text are no examples.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def logistic_fit(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float = 0.1
) -> np.ndarray:
    """Weights of a logistic regression that stay near ``prior`` where examples
    say little, the free intercept last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    centre = np.append(prior, 0.0)
    ridge = np.diag([strength] * len(prior) + [1e-3])
    weights = centre.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + ridge @ (weights - centre)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights
