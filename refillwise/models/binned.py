"""Boosted classification trees grown on a bounded sample with binned features.

For searches over many settings: the sample is small enough to be sent to
every task, so Spark fits the settings side by side, one fit per task, and no
fit waits for a cluster-wide aggregation at every tree level.

Trees follow the second-order boosting of Chen and Guestrin (2016,
arXiv:1603.02754) with logistic loss: a leaf's value is ``-G / (H + 1)`` for
the sums of gradients and hessians of its rows, and each side of a split
needs a hessian sum of at least 1. Rows and columns are drawn anew per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.models.trees import Ensemble, Tree
from refillwise.session import work_dir

# Customers that a fit learns from at most; beyond it, a random sample of them.
MAX_ROWS = 50_000
BINS = 64
PENALTY = 1.0
LEAST_HESSIAN = 1.0
LEAST_GAIN = 1e-6
TREE = ("feature array<int>, threshold array<double>, left array<int>, right array<int>, "
        "value array<double>, cover array<double>, gain array<double>")


def lowest(rows: DataFrame, place: Column, n: int) -> DataFrame:
    """Little more than ``n`` rows, among them the ``n`` with the lowest ``place``, a 64-bit hash.

    Every task sends its own first ``n`` rows to the driver when a sorted table is
    cut there. So rows that come too late for any cut are left out before.
    """
    share = (1.2 * n + 1000) / max(1, rows.count())
    if share >= 1:
        return rows
    few = rows.where(place < int(share * 2 ** 64) - 2 ** 63)
    return few if few.count() >= n else rows


@dataclass
class Sample:
    """Rows for fitting: bin numbers, bin limits, labels and folds."""

    bins: np.ndarray
    limits: list[np.ndarray]
    label: np.ndarray
    fold: np.ndarray

    @classmethod
    def draw(cls, rows: DataFrame, features: list[str], label: str, max_rows: int = MAX_ROWS,
             seed: int = 42, key: str = "cust_no") -> Sample:
        """At most ``max_rows`` rows in a random order that depends on ``key`` alone."""
        place = F.xxhash64(F.lit(seed), F.col(key))
        table = (lowest(rows, place, max_rows).orderBy(place, key).limit(max_rows)
                 .select(F.col(label).cast("int").alias("_label"), "fold",
                         *[F.col(f).cast("double") for f in features]).toPandas())
        bins = np.zeros((len(table), len(features)), dtype=np.uint8)
        limits = []
        for j, name in enumerate(features):
            x = table[name].to_numpy()
            values = np.unique(x)
            if len(values) > BINS:
                values = np.unique(np.quantile(x, np.linspace(0, 1, BINS), method="nearest"))
            limits.append((values[:-1] + values[1:]) / 2)
            bins[:, j] = np.searchsorted(limits[-1], x)
        return cls(bins, limits, table["_label"].to_numpy(dtype=float), table["fold"].to_numpy())


def grow_tree(sample: Sample, gradient: np.ndarray, hessian: np.ndarray, weight: np.ndarray,
              columns: np.ndarray, depth: int, rate: float) -> tuple[Tree, np.ndarray]:
    """One tree, grown level by level, and the leaf that each row falls into."""
    bins, width = sample.bins[:, columns].astype(np.int64), len(columns)
    at, place = np.zeros(len(bins), dtype=np.int64), np.arange(width) * BINS
    open_rows, local, levels, first = np.arange(len(bins)), np.zeros(len(bins), dtype=np.int64), [], 0
    nodes = 1
    for level in range(depth + 1):
        g, h = gradient[open_rows], hessian[open_rows]
        sum_g, sum_h = np.bincount(local, g, nodes), np.bincount(local, h, nodes)
        part = {"feature": np.full(nodes, -1), "threshold": np.zeros(nodes), "left": np.full(nodes, -1),
                "right": np.full(nodes, -1), "value": -rate * sum_g / (sum_h + PENALTY),
                "cover": np.bincount(local, weight[open_rows], nodes), "gain": np.zeros(nodes)}
        levels.append(part)
        if level == depth:
            break
        cell = ((local * width * BINS)[:, None] + place + bins[open_rows]).ravel()
        shape = (nodes, width, BINS)
        left_g = np.bincount(cell, np.repeat(g, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
        left_h = np.bincount(cell, np.repeat(h, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
        all_g, all_h = sum_g[:, None, None], sum_h[:, None, None]
        gain = (left_g ** 2 / (left_h + PENALTY) + (all_g - left_g) ** 2 / (all_h - left_h + PENALTY)
                - all_g ** 2 / (all_h + PENALTY))
        gain[(left_h < LEAST_HESSIAN) | (all_h - left_h < LEAST_HESSIAN)] = 0
        gain = gain.reshape(nodes, -1)
        best = gain.argmax(axis=1)
        top = gain[np.arange(nodes), best]
        split = np.flatnonzero(top > LEAST_GAIN)
        if not len(split):
            break
        column, cut = np.divmod(best[split], BINS)
        following = first + nodes
        part["feature"][split] = columns[column]
        part["threshold"][split] = [sample.limits[f][c] for f, c in zip(columns[column], cut)]
        part["left"][split] = following + 2 * np.arange(len(split))
        part["right"][split] = part["left"][split] + 1
        part["gain"][split] = top[split]
        child = np.full(nodes, -1)
        child[split] = 2 * np.arange(len(split))
        column_of, cut_of = np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=np.int64)
        column_of[split], cut_of[split] = column, cut
        goes_on = child[local] >= 0
        open_rows, local = open_rows[goes_on], local[goes_on]
        local = child[local] + (bins[open_rows, column_of[local]] > cut_of[local])
        first, nodes = following, 2 * len(split)
        at[open_rows] = first + local
    tree = Tree(**{name: np.concatenate([part[name] for part in levels]) for name in levels[0]})
    return tree, at


def boost(sample: Sample, n_trees: int, learning_rate: float, max_depth: int, subsample: float,
          colsample: float, seed: int = 42) -> list[Tree]:
    """``n_trees`` trees; the first trees of a longer fit are those of a shorter one."""
    rng = np.random.default_rng(seed)
    margin, rows = np.zeros(len(sample.label)), len(sample.label)
    width, trees = sample.bins.shape[1], []
    for _ in range(n_trees if rows else 0):
        weight = (rng.random(rows) < subsample).astype(float)
        columns = np.sort(rng.choice(width, max(1, round(colsample * width)), replace=False))
        p = 1 / (1 + np.exp(-margin))
        tree, leaf = grow_tree(sample, weight * (p - sample.label), weight * p * (1 - p), weight,
                               columns, max_depth, learning_rate)
        margin += tree.value[leaf]
        trees.append(tree)
    return trees


def fit_trees(spark: SparkSession, sample: Sample, fits: list[tuple[dict, int | None]]) -> DataFrame:
    """Fit every (settings, fold left out) in a task of its own.

    The trees (``fit``, ``tree`` and the arrays of a tree) are written to the
    shared working folder, since those of a large search outgrow one machine.
    """
    shared = spark.sparkContext.broadcast(sample)

    def fit(batches):
        import pandas as pd
        for pdf in batches:
            for number in pdf["id"]:
                settings, left_out = fits[number]
                data = shared.value
                use = data.fold != left_out if left_out is not None else np.ones(len(data.fold), dtype=bool)
                data = Sample(data.bins[use], data.limits, data.label[use], data.fold[use])
                trees = boost(data, **settings)
                yield pd.DataFrame([vars(t) for t in trees]).assign(fit=number, tree=range(len(trees))) \
                    if trees else pd.DataFrame()

    path = work_dir(spark, "trees")
    spark.range(0, len(fits), 1, len(fits)).mapInPandas(fit, f"fit long, tree int, {TREE}").write.parquet(path)
    shared.unpersist()
    return spark.read.schema(f"fit long, tree int, {TREE}").parquet(path)


def ensembles(grown: DataFrame, fits: list[int], n_features: int, scores_only: bool = False) -> list[Ensemble]:
    """The models of some fits; with ``scores_only`` without the covers and gains of their nodes."""
    unused = ["cover", "gain"] if scores_only else []
    table = grown.where(F.col("fit").isin(fits)).drop(*unused).toArrow() \
        .sort_by([("fit", "ascending"), ("tree", "ascending")]).combine_chunks()
    trees: dict[int, list[Tree]] = {number: [] for number in fits}
    columns = {name: table.column(name) for name in Tree.__dataclass_fields__ if name not in unused}
    for i, number in enumerate(table.column("fit").to_pylist()):
        arrays = {name: column[i].values.to_numpy() for name, column in columns.items()}
        trees[number].append(Tree(**dict.fromkeys(unused, np.empty(0)), **arrays))
    return [Ensemble(t, np.ones(len(t)), n_features) for t in trees.values()]


def fit_each(spark: SparkSession, sample: Sample, fits: list[tuple[dict, int | None]]) -> list[Ensemble]:
    """The models of a few fits, each grown in a task of its own."""
    return ensembles(fit_trees(spark, sample, fits), list(range(len(fits))), sample.bins.shape[1])


def tree_of(row: dict) -> Tree:
    return Tree(**{name: np.array(row[name]) for name in Tree.__dataclass_fields__})


def save_ensemble(spark: SparkSession, ensemble: Ensemble, features: list[str], path: str) -> None:
    """Write one row per tree, with the names of the features."""
    rows = [(i, features, *(getattr(t, n).tolist() for n in Tree.__dataclass_fields__))
            for i, t in enumerate(ensemble.trees)]
    spark.createDataFrame(rows, f"tree int, features array<string>, {TREE}").write.parquet(path)


def read_ensemble(spark: SparkSession, path: str) -> tuple[Ensemble, list[str]]:
    """A saved ensemble and the names of its features."""
    rows = [r.asDict() for r in spark.read.parquet(path).orderBy("tree").collect()]
    features = list(rows[0]["features"]) if rows else []
    return Ensemble([tree_of(r) for r in rows], np.ones(len(rows)), len(features)), features
