"""Bounded samples of labelled documents and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import stored

MAX_LABELLED = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                   max_rows: int = MAX_LABELLED, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Texts with a ``label`` of 0 or 1, written once: ``doc``, ``label``, ``text``.

    ``usable`` keeps the labels that may be learnt from. Of more than
    ``max_rows``, those whose ids hash lowest are taken, so the classes keep
    their shares. Ids labelled both ways are left out.
    """
    known = (labels.where(usable & F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col(doc_id).alias("doc"))
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
             .where(F.col("label") == F.col("other")).drop("other")
             .orderBy(F.xxhash64(F.lit("sample"), F.col("doc")), "doc").limit(max_rows))
    texts = docs.select(F.col(doc_id).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(known), "doc"), "labelled")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4,
                 steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if len(x) == 0:
        return w
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * len(x) * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + (penalty * len(x) + 1e-9) * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
