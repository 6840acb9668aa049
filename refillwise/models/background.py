"""Exact Shapley values of a tree ensemble against a set of background rows.

The value of a set of features is the mean margin of rows that take these
features from the explained row and all others from a background row. A leaf
counts towards such a mixed row if every feature on its path meets its
conditions there. So all that matters of a row is, for each leaf, which of
the path's features meet them: a bit mask. Background rows are counted by leaf
and mask in one pass, and what a leaf adds to the Shapley values follows from
these counts for every mask that an explained row can have. The work grows
with background rows plus explained rows, not with their product.

Counts and contributions hold up to ``4 ** m`` steps and ``2 ** m`` entries
per leaf, for ``m`` different features on its path, so they suit trees of
moderate depth and are bounded by the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.models.boosting import FittedTrees
from refillwise.models.trees import Ensemble

CELLS = 4_000_000


@dataclass
class Leaves:
    """Leaves whose paths use the same number of different features.

    A feature meets its conditions if it lies above ``low`` and not above
    ``high``.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def masks(self, x: np.ndarray) -> np.ndarray:
        """For each row and leaf, the features that meet their conditions, as bits."""
        mask = np.zeros((len(x), len(self.value)), dtype=np.int64)
        for bit in range(self.feature.shape[1]):
            values = x[:, self.feature[:, bit]]
            mask |= ((values > self.low[:, bit]) & (values <= self.high[:, bit])).astype(np.int64) << bit
        return mask


def leaves_by_width(ensemble: Ensemble) -> list[Leaves]:
    """The leaves of all trees, grouped by the number of features on their paths."""
    found: dict[int, list] = {}
    for tree, weight in zip(ensemble.trees, ensemble.weights):
        below = [(tree.root, {})]
        while below:
            node, path = below.pop()
            if tree.is_leaf(node):
                found.setdefault(len(path), []).append(
                    (path, tree.value[node] * weight * ensemble.margin_scale))
                continue
            f, cut = int(tree.feature[node]), tree.threshold[node]
            low, high = path.get(f, (-np.inf, np.inf))
            below.append((int(tree.left[node]), {**path, f: (low, min(high, cut))}))
            below.append((int(tree.right[node]), {**path, f: (max(low, cut), high)}))
    groups = []
    for width, leaves in sorted(found.items()):
        limits = np.array([list(p.values()) for p, _ in leaves], dtype=float).reshape(len(leaves), width, 2)
        groups.append(Leaves(np.array([list(p) for p, _ in leaves], dtype=np.int64).reshape(len(leaves), width),
                             limits[:, :, 0], limits[:, :, 1], np.array([v for _, v in leaves])))
    return groups


@lru_cache(maxsize=16)
def shares(width: int) -> np.ndarray:
    """Shapley values of a leaf of value 1, by background mask, explained mask and feature.

    Features that meet the conditions only in the explained row must all join
    before the first one that meets them only in the background row.
    """
    masks = np.arange(1 << width)
    bits = (masks[:, None] >> np.arange(width)) & 1
    behind, ahead = bits[:, None, :], bits[None, :, :]
    only_ahead, only_behind = ahead & ~behind & 1, behind & ~ahead & 1
    a, b = only_ahead.sum(axis=2), only_behind.sum(axis=2)
    fact = np.array([factorial(n) for n in range(width + 1)], dtype=float)
    joins = np.where(a > 0, fact[a - 1] * fact[b] / fact[a + b], 0)
    leaves = np.where(b > 0, fact[a] * fact[b - 1] / fact[a + b], 0)
    possible = ((ahead | behind).sum(axis=2) == width)
    return (only_ahead * joins[..., None] - only_behind * leaves[..., None]) * possible[..., None]


def count_masks(rows: DataFrame, features: list[str], groups: list[Leaves]) -> DataFrame:
    """Background rows by leaf and mask."""
    def count(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            for number, leaves in enumerate(groups):
                width, n = leaves.feature.shape[1], len(leaves.value)
                for part in np.array_split(x, max(1, len(x) * n // CELLS)):
                    cell = (np.arange(n) << width) + leaves.masks(part)
                    cells, rows_in = np.unique(cell, return_counts=True)
                    yield pd.DataFrame({"width": number, "cell": cells, "n": rows_in})

    return (rows.select(*features).mapInPandas(count, "width int, cell long, n long")
            .groupBy("width", "cell").agg(F.sum("n").alias("n")))


def contributions(groups: list[Leaves], counts: pd.DataFrame) -> tuple[list[np.ndarray], float]:
    """Per group, what each leaf adds by explained mask and feature; and the mean margin."""
    tables, mean = [], 0.0
    for number, leaves in enumerate(groups):
        width, n = leaves.feature.shape[1], len(leaves.value)
        mine = counts[counts["width"] == number]
        rows = np.zeros(n << width)
        rows[mine["cell"].to_numpy()] = mine["n"].to_numpy()
        rows = rows.reshape(n, 1 << width)
        portion = rows / rows.sum(axis=1, keepdims=True) * leaves.value[:, None]
        mean += float(portion[:, -1].sum())
        tables.append((portion @ shares(width).reshape(1 << width, -1)).reshape(n, 1 << width, width))
    return tables, mean


def background_shap(fitted: FittedTrees, explained: DataFrame, background: DataFrame,
                    key: str = "cust_no") -> DataFrame:
    """Long table of (key, feature, value, Shapley value, base, margin).

    Empty when there are no background rows.
    """
    features, ensemble = fitted.features, fitted.ensemble
    groups = leaves_by_width(ensemble)
    counts = count_masks(background, features, groups).toPandas()
    schema = (f"`{key}` {explained.schema[key].dataType.simpleString()}, feature string, feature_value double, "
              "shap_value double, base_value double, margin double")
    if counts.empty:
        return explained.sparkSession.createDataFrame([], schema)
    tables, mean = contributions(groups, counts)
    shared = fitted.spark.sparkContext.broadcast((groups, tables, ensemble))
    k, cells = len(features), sum(g.feature.size for g in groups)

    def explain(batches):
        groups, tables, ensemble = shared.value
        for whole in batches:
            for start in range(0, len(whole), step := max(1, CELLS // max(cells, 1))):
                pdf = whole.iloc[start:start + step]
                x = pdf[features].to_numpy(dtype=float)
                phi = np.zeros(len(x) * k)
                for leaves, table in zip(groups, tables):
                    added = table[np.arange(len(leaves.value)), leaves.masks(x)]
                    place = np.arange(len(x))[:, None, None] * k + leaves.feature
                    phi += np.bincount(place.ravel(), added.ravel(), len(phi))
                yield pd.DataFrame({
                    key: np.repeat(pdf[key].to_numpy(), k), "feature": np.tile(np.array(features, dtype=object), len(x)),
                    "feature_value": x.ravel(), "shap_value": phi, "base_value": mean,
                    "margin": np.repeat(ensemble.margins(x), k)})

    return explained.select(key, *features).mapInPandas(explain, schema)
