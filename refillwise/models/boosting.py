"""Boosted-tree classifiers and regressors on customer tables (MLlib).

Parameter names follow MLlib: ``maxIter`` trees, ``stepSize`` learning rate,
``maxDepth``, ``subsamplingRate`` (row sampling) and ``featureSubsetStrategy``
(column sampling, drawn per node). MLlib has no L1/L2 leaf penalties; they
are rejected rather than silently ignored.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.models.trees import Ensemble, load_ensemble
from refillwise.session import work_dir

CLASSIFIER_DEFAULTS = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 6}
UNSUPPORTED = {"reg_alpha", "reg_lambda"}
SEED = 42
# Rows of a partition that a fit reads, where the cores are too few for all rows.
PARTITION_ROWS = 200_000


def check_params(params: dict) -> dict:
    bad = UNSUPPORTED & set(params)
    if bad:
        raise ValueError(f"no MLlib equivalent for {sorted(bad)}; "
                         "use minInstancesPerNode or minInfoGain instead")
    return params


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out).transform(df)


def for_fitting(rows: DataFrame) -> DataFrame:
    """The rows in about one partition per core.

    At every level of every tree each partition sends the statistics of all open
    nodes, so the data shuffled by a fit grows with the partitions, not with the rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, math.ceil(rows.count() / PARTITION_ROWS)))


def classifier(label: str = "active_flag", **params) -> GBTClassifier:
    settings = {**CLASSIFIER_DEFAULTS, **check_params(params)}
    return GBTClassifier(labelCol=label, featuresCol="features", seed=SEED,
                         lossType="logistic", **settings)


def regressor(label: str, **params) -> GBTRegressor:
    settings = {**CLASSIFIER_DEFAULTS, **check_params(params)}
    return GBTRegressor(labelCol=label, featuresCol="features", seed=SEED,
                        lossType="squared", **settings)


def probability_of_one(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn("probability_reorder",
                             vector_to_array(F.col(col)).getItem(1))


class FittedTrees:
    """A fitted ensemble with its feature names and NumPy arrays.

    ``model`` is the MLlib model, or None where the trees were grown elsewhere
    and are given as ``ensemble``.
    """

    def __init__(self, spark, model, features: list[str], classification: bool = True,
                 ensemble: Ensemble | None = None):
        self.spark = spark
        self.model = model
        self.features = features
        self.classification = classification
        self._ensemble = ensemble

    @property
    def ensemble(self) -> Ensemble:
        if self._ensemble is None:
            scale = 2.0 if self.classification else 1.0
            self._ensemble = load_ensemble(self.spark, self.model,
                                           work_dir(self.spark, "model"), scale)
        return self._ensemble

    def first_trees(self, n: int) -> FittedTrees:
        """The model after ``n`` rounds of boosting."""
        whole = self.ensemble
        return FittedTrees(self.spark, None, self.features, self.classification,
                           replace(whole, trees=whole.trees[:n], weights=whole.weights[:n]))

    def margins_frame(self, df: DataFrame, keys: list[str],
                      cumulative: bool = False) -> DataFrame:
        """Per-row margin (log-odds for classifiers), or one per round."""
        bc = self.spark.sparkContext.broadcast(self.ensemble)
        feats = self.features
        n_trees = len(self.ensemble.trees)

        if cumulative:
            schema = ", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
                               + ["round int", "margin double"])
        else:
            schema = ", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
                               + ["margin double"])

        def score(batches):
            ens = bc.value
            for pdf in batches:
                X = pdf[feats].to_numpy(dtype=float)
                if cumulative:
                    m = ens.margins(X, cumulative=True)
                    out = pdf[keys].loc[pdf.index.repeat(n_trees)].reset_index(drop=True)
                    out["round"] = np.tile(np.arange(1, n_trees + 1, dtype=np.int32), len(pdf))
                    out["margin"] = m.reshape(-1)
                else:
                    out = pdf[keys].copy()
                    out["margin"] = ens.margins(X)
                yield out

        return df.select(*keys, *feats).mapInPandas(score, schema)

    def shap_frame(self, df: DataFrame, key: str = "cust_no") -> DataFrame:
        """Long table of (key, feature, value, Shapley value, base, margin)."""
        from refillwise.models.trees import ensemble_shap
        bc = self.spark.sparkContext.broadcast(self.ensemble)
        feats = self.features
        key_type = df.schema[key].dataType.simpleString()
        schema = (f"`{key}` {key_type}, feature string, feature_value double, "
                  "shap_value double, base_value double, margin double")

        def explain(batches):
            ens = bc.value
            base = ens.expected_value()
            for pdf in batches:
                if pdf.empty:
                    continue
                X = pdf[feats].to_numpy(dtype=float)
                phi = ensemble_shap(ens, X)
                margin = ens.margins(X)
                n, k = X.shape
                yield pd.DataFrame({
                    key: np.repeat(pdf[key].to_numpy(), k),
                    "feature": np.tile(np.array(feats, dtype=object), n),
                    "feature_value": X.reshape(-1),
                    "shap_value": phi.reshape(-1),
                    "base_value": np.full(n * k, base),
                    "margin": np.repeat(margin, k),
                })

        return df.select(key, *feats).mapInPandas(explain, schema)


def split_gains(spark, fitted: FittedTrees) -> DataFrame:
    """Gain of every split node, with its feature name (a model-sized table)."""
    ens = fitted.ensemble
    rows = []
    for tree in ens.trees:
        for f, g in zip(tree.feature, tree.gain):
            if f >= 0:
                rows.append((fitted.features[int(f)], float(g)))
    return spark.createDataFrame(rows, "feature string, gain double")


def feature_importance(spark, fitted: FittedTrees, k: int = 10) -> DataFrame:
    """Top ``k`` features by mean split gain, raw and normalised."""
    from pyspark.sql import Window
    gains = split_gains(spark, fitted).groupBy("feature").agg(
        F.avg("gain").alias("mean_gain"))
    total = gains.select(F.sum("mean_gain")).scalar()
    ranked = gains.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean_gain"), F.asc("feature"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "feature", "mean_gain",
        (F.col("mean_gain") / total).alias("normalized_gain"))
