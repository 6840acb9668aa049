"""Standardisation and principal components of customer features.

Fitted state (means, deviations, components) has one entry per feature, so
it is brought to the driver and applied as literals; the rows are never
collected. Covariance is accumulated across partitions by MLlib's PCA.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_features(df: DataFrame, exclude: set[str] | None = None) -> list[str]:
    skip = {"cust_no"} | set(exclude or ())
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def fit_standardizer(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over its non-null values."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str],
                stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Z-score columns in place; constant columns become 0, nulls stay null."""
    stats = stats or fit_standardizer(df, cols)
    out = {}
    for c in cols:
        mean, std = stats[c]
        if mean is None:
            out[c] = F.lit(None).cast("double")
        elif not std:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(mean)) / F.lit(std)
    return df.withColumns(out)


def standardized_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(``cust_no``, ``feature``, ``z``) rows of the standardised columns."""
    z = standardize(df.select("cust_no", *[F.col(c).cast("double") for c in cols]), cols)
    return z.unpivot("cust_no", cols, "feature", "z")


class PcaResult:
    """Components (feature x component), variance ratios and the chosen k."""

    def __init__(self, features: list[str], components: np.ndarray,
                 ratios: np.ndarray, k: int, mean: np.ndarray):
        self.features = features
        self.components = components
        self.ratios = ratios
        self.k = k
        self.mean = mean


def fit_pca(df: DataFrame, cols: list[str], variance: float = 0.95) -> PcaResult:
    """Principal components of the (null as 0) columns of ``df``.

    Components are ordered by decreasing eigenvalue and signed so that each
    one's largest-magnitude loading is positive; k is the fewest components
    whose cumulative variance ratio exceeds ``variance``.
    """
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                         for c in cols])
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(filled)
    model = PCA(k=len(cols), inputCol="_v", outputCol="_p").fit(vec)
    comps = model.pc.toArray().copy()
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    ratios = np.asarray(model.explainedVariance.toArray(), dtype=float)
    ratios = ratios / ratios.sum() if ratios.sum() > 0 else ratios
    cum = np.cumsum(ratios)
    k = int(np.searchsorted(cum, variance, side="right") + 1)
    k = min(k, len(cols))
    row = filled.agg(*[F.avg(c) for c in cols]).first()
    mean = np.array([row[i] or 0.0 for i in range(len(cols))])
    return PcaResult(cols, comps, ratios, k, mean)


def project(df: DataFrame, pca: PcaResult, keys: list[str],
            components: int | None = None) -> DataFrame:
    """Wide projection: ``PC1..PCk`` = centred (null as 0) vector . component."""
    k = components or pca.k
    x = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(float(m))
         for c, m in zip(pca.features, pca.mean)}
    pcs = {}
    for j in range(k):
        terms = [x[c] * F.lit(float(pca.components[i, j]))
                 for i, c in enumerate(pca.features)]
        pcs[f"PC{j + 1}"] = sum(terms[1:], terms[0])
    return df.select(*keys, *[v.alias(n) for n, v in pcs.items()])


def projection_long(df: DataFrame, pca: PcaResult) -> DataFrame:
    wide = project(df, pca, ["cust_no"])
    names = [f"PC{j + 1}" for j in range(pca.k)]
    ratio = F.element_at(F.array(*[F.lit(float(r)) for r in pca.ratios[:pca.k]]),
                         F.col("component"))
    return (wide.unpivot("cust_no", names, "_pc", "score")
            .withColumn("component", F.regexp_extract("_pc", r"(\d+)", 1).cast("int"))
            .withColumn("explained_variance_ratio", ratio)
            .select("cust_no", "component", "score", "explained_variance_ratio"))


def top_loadings(spark, pca: PcaResult, components: int = 10, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute loadings of each leading component."""
    rows = []
    for j in range(min(components, pca.k)):
        order = sorted(range(len(pca.features)),
                       key=lambda i: (-abs(pca.components[i, j]), pca.features[i]))
        for rank, i in enumerate(order[:k], start=1):
            rows.append((j + 1, rank, pca.features[i], float(pca.components[i, j])))
    return spark.createDataFrame(
        rows, "component int, rank int, feature string, loading double")


def vector_column(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def vector_values(col: str):
    return vector_to_array(F.col(col))
