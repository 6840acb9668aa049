"""Fitted tree ensembles as NumPy arrays, and exact TreeSHAP.

A fitted MLlib ensemble is saved to the shared working folder and its node
table read back; the arrays are bounded by the model (trees x nodes), not
by the data, and are shipped to executors as a broadcast variable. Rows are
then processed in Arrow batches inside ``mapInPandas``.

TreeSHAP gives the path-dependent values of Lundberg, Erion and Lee (2018,
arXiv:1802.03888), with node covers taken from the training counts recorded in
each node. What a leaf adds depends only on which conditions of its path a row
meets, so the values of all such patterns are worked out once per leaf and
looked up for the rows of a batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations
from math import factorial

import numpy as np
from pyspark.sql import SparkSession

# Leaves whose tables are held at a time.
LEAVES = 64


@dataclass
class Tree:
    feature: np.ndarray     # split feature per node, -1 for a leaf
    threshold: np.ndarray   # go left when x <= threshold
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray       # node prediction
    cover: np.ndarray       # training rows that reached the node
    gain: np.ndarray

    @property
    def root(self) -> int:
        return 0

    def is_leaf(self, node: int) -> bool:
        return self.feature[node] < 0


@dataclass
class Ensemble:
    trees: list[Tree]
    weights: np.ndarray
    n_features: int
    # MLlib's binary GBT predicts P(y=1) = 1 / (1 + exp(-2 m)) from the
    # weighted tree sum m, so the log-odds margin is 2 m.
    margin_scale: float = 1.0

    def tree_margin(self, t: int, X: np.ndarray) -> np.ndarray:
        tree = self.trees[t]
        node = np.zeros(X.shape[0], dtype=np.int64)
        for _ in range(len(tree.feature)):
            feat = tree.feature[node]
            inner = feat >= 0
            if not inner.any():
                break
            x = X[np.arange(X.shape[0]), np.where(inner, feat, 0)]
            go_left = x <= tree.threshold[node]
            nxt = np.where(go_left, tree.left[node], tree.right[node])
            node = np.where(inner, nxt, node)
        return tree.value[node] * self.weights[t] * self.margin_scale

    def margins(self, X: np.ndarray, cumulative: bool = False) -> np.ndarray:
        parts = np.stack([self.tree_margin(t, X) for t in range(len(self.trees))], axis=1)
        return np.cumsum(parts, axis=1) if cumulative else parts.sum(axis=1)

    def expected_value(self) -> float:
        total = 0.0
        for t, tree in enumerate(self.trees):
            leaves = tree.feature < 0
            total += self.weights[t] * float(
                (tree.value[leaves] * tree.cover[leaves]).sum() / tree.cover[0])
        return total * self.margin_scale


def ensemble_from_nodes(rows: list[dict], weights: list[float], n_features: int,
                        margin_scale: float = 1.0) -> Ensemble:
    """Build arrays from node records (treeID, id, prediction, rawCount, ...)."""
    by_tree: dict[int, list[dict]] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for t in sorted(by_tree):
        nodes = sorted(by_tree[t], key=lambda r: r["id"])
        index = {r["id"]: i for i, r in enumerate(nodes)}

        def child(v):
            return index.get(v, -1) if v is not None and v >= 0 else -1

        feat = np.array([r["featureIndex"] if r["leftChild"] is not None and r["leftChild"] >= 0
                         else -1 for r in nodes], dtype=np.int64)
        thr = np.array([r["threshold"] if r["threshold"] is not None else 0.0
                        for r in nodes], dtype=float)
        trees.append(Tree(feature=feat, threshold=thr,
                          left=np.array([child(r["leftChild"]) for r in nodes]),
                          right=np.array([child(r["rightChild"]) for r in nodes]),
                          value=np.array([r["prediction"] for r in nodes], dtype=float),
                          cover=np.array([r["rawCount"] for r in nodes], dtype=float),
                          gain=np.array([r["gain"] for r in nodes], dtype=float)))
    return Ensemble(trees, np.asarray(weights, dtype=float), n_features, margin_scale)


def node_table(spark: SparkSession, model_path: str):
    """Node records of a saved MLlib tree ensemble as a DataFrame."""
    data = spark.read.parquet(f"{model_path}/data")
    return data.selectExpr(
        "treeID", "nodeData.id AS id", "nodeData.prediction AS prediction",
        "nodeData.rawCount AS rawCount", "nodeData.gain AS gain",
        "nodeData.leftChild AS leftChild", "nodeData.rightChild AS rightChild",
        "nodeData.split.featureIndex AS featureIndex",
        "try_element_at(nodeData.split.leftCategoriesOrThreshold, 1) AS threshold")


def load_ensemble(spark: SparkSession, model, model_path: str,
                  margin_scale: float = 1.0) -> Ensemble:
    """Save ``model`` under ``model_path`` and rebuild it as arrays."""
    model.write().overwrite().save(model_path)
    meta = spark.read.text(f"{model_path}/metadata").first()[0]
    n_features = int(json.loads(meta).get("numFeatures", model.numFeatures))
    rows = [r.asDict() for r in node_table(spark, model_path).collect()]
    return ensemble_from_nodes(rows, list(model.treeWeights), n_features, margin_scale)


# --- TreeSHAP -----------------------------------------------------------------

def leaf_paths(tree: Tree) -> list[tuple[float, dict[int, list]]]:
    """Value of every leaf that rows reached, with the conditions on its path.

    Per feature on the path: the interval (above, up to) that leads to the leaf,
    and the share of rows that take these branches.
    """
    leaves, open_nodes = [], [(tree.root, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if tree.is_leaf(node):
            leaves.append((float(tree.value[node]), path))
            continue
        f, cut = int(tree.feature[node]), float(tree.threshold[node])
        above, upto, share = path.get(f, (-np.inf, np.inf, 1.0))
        for child, limits in ((int(tree.left[node]), (above, min(upto, cut))),
                              (int(tree.right[node]), (max(above, cut), upto))):
            part = tree.cover[child] / tree.cover[node]
            open_nodes.append((child, {**path, f: (*limits, share * part)}))
    return leaves


def leaf_table(value: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Shapley values of leaves for every pattern of conditions met.

    ``share`` is (leaves, k); the result is (leaves, 2 ** k, k), where bit j of
    the pattern says that a row meets condition j. A condition's weight over
    all orders of the others is the integral over t in (0, 1) of the product of
    ``share * (1 - t) + met * t`` over these. It is a polynomial of degree
    k - 1, which Gauss-Legendre quadrature integrates exactly.
    """
    k = share.shape[1]
    met = (np.arange(2 ** k)[:, None] >> np.arange(k)) & 1
    points, weights = np.polynomial.legendre.leggauss(k // 2 + 1)
    total = np.zeros((len(share), 2 ** k, k))
    for t, w in zip((points + 1) / 2, weights / 2):
        factor = share[:, None, :] * (1 - t) + met * t
        before, after = np.ones_like(factor), np.ones_like(factor)
        before[..., 1:] = np.cumprod(factor[..., :-1], axis=2)
        after[..., :-1] = np.cumprod(factor[..., :0:-1], axis=2)[..., ::-1]
        total += w * before * after
    return total * (met - share[:, None, :]) * value[:, None, None]


def tree_shap(tree: Tree, X: np.ndarray, n_features: int) -> np.ndarray:
    """Path-dependent Shapley values of one tree's output for each row."""
    phi = np.zeros((n_features, X.shape[0]))
    columns = np.ascontiguousarray(X.T)
    by_length: dict[int, list] = {}
    for value, path in leaf_paths(tree):
        by_length.setdefault(len(path), []).append((value, path))
    for k, leaves in by_length.items():
        for start in range(0, len(leaves) if k else 0, LEAVES):
            part = leaves[start:start + LEAVES]
            table = leaf_table(np.array([v for v, _ in part]),
                               np.array([[c[2] for c in path.values()] for _, path in part]))
            for (_, path), values in zip(part, table):
                pattern = np.zeros(X.shape[0], dtype=np.int64)
                for j, (f, (above, upto, _)) in enumerate(path.items()):
                    met = ~(columns[f] <= above) if above > -np.inf else True
                    if upto < np.inf:
                        met = met & (columns[f] <= upto)
                    pattern |= np.asarray(met).astype(np.int64) << j
                for j, f in enumerate(path):
                    phi[f] += values[:, j][pattern]
    return phi.T


def ensemble_shap(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    total = np.zeros((X.shape[0], ens.n_features))
    for t, tree in enumerate(ens.trees):
        total += ens.weights[t] * tree_shap(tree, X, ens.n_features)
    return total * ens.margin_scale


def brute_force_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values by enumerating feature subsets (for small trees)."""
    used = sorted({int(f) for f in tree.feature if f >= 0})

    def value(subset: set[int]) -> float:
        def ev(node: int) -> float:
            if tree.is_leaf(node):
                return tree.value[node]
            d = int(tree.feature[node])
            left, right = int(tree.left[node]), int(tree.right[node])
            if d in subset:
                return ev(left) if x[d] <= tree.threshold[node] else ev(right)
            c = tree.cover[node]
            return (tree.cover[left] * ev(left) + tree.cover[right] * ev(right)) / c
        return ev(tree.root)

    phi = np.zeros(n_features)
    m = len(used)
    for i in used:
        others = [j for j in used if j != i]
        for size in range(len(others) + 1):
            weight = factorial(size) * factorial(m - size - 1) / factorial(m)
            for s in combinations(others, size):
                phi[i] += weight * (value(set(s) | {i}) - value(set(s)))
    return phi
