"""Exact ranks and running sums without a single-partition window.

A window with no ``partitionBy`` sorts everything in one task. Here keys are
first cut into ordered buckets whose bounds are known in advance (top bits
of a hash, or approximate quantiles of a score); each bucket is ranked on
its own and shifted by the exact cumulative size of the buckets before it.
The bucket totals are a table of at most a few thousand rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def hash_order(key: Column, seed: int) -> Column:
    """A seeded pseudo-random 64-bit order value of ``key``."""
    return F.xxhash64(F.lit(seed), key)


def hash_rank(df: DataFrame, key: str, seed: int, out: str = "_rank") -> DataFrame:
    """Exact 1-based rank of each row by a seeded hash of ``key``.

    Ties of the hash are broken by the key, so the rank depends only on the
    seed and the key values, never on partitioning or input order. Rows are
    bucketed by the hash's top bits (monotone in the hash), ranked within
    their bucket and offset by the sizes of all lower buckets.
    """
    h = hash_order(F.col(key), seed)
    shift = 64 - HASH_BUCKET_BITS
    keyed = df.withColumns({"_h": h, "_b": F.shiftright(h, shift)})
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.select(
        "_b", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_h", key)
    ranked = keyed.withColumn("_r", F.row_number().over(within))
    return (ranked.join(F.broadcast(offsets), "_b")
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_h", "_b", "_r", "_off"))


def quantile_buckets(df: DataFrame, col: str, buckets: int = 256,
                     rel_error: float = 1e-3) -> list[float]:
    """Ordered split points of ``col`` for range bucketing (driver-side list).

    The list has at most ``buckets + 1`` entries whatever the data size.
    """
    probs = [i / buckets for i in range(1, buckets)]
    points = df.where(F.col(col).isNotNull() & ~F.isnan(col)) \
        .approxQuantile(col, probs, rel_error)
    # Without any finite value one split point still makes valid buckets.
    finite = sorted({p for p in points if math.isfinite(p)}) or [0.0]
    return [float("-inf"), *finite, float("inf")]


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   value_cols: list[str], buckets: int = 256) -> DataFrame:
    """Add ``<value>_before``: the exact sum of ``value`` over rows of the
    same group with a strictly smaller ``order_col``.

    ``df`` must hold one row per (group, order value), as after a
    ``groupBy``. Rows are range-bucketed on ``order_col``, summed within
    their bucket and shifted by the totals of the lower buckets of the group.
    """
    splits = quantile_buckets(df, order_col, buckets)
    bucketed = Bucketizer(splits=splits, inputCol=order_col, outputCol="_qb",
                          handleInvalid="keep").transform(
        df.withColumn(order_col, F.col(order_col).cast("double")))
    totals = bucketed.groupBy(*group_cols, "_qb").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    lower = Window.partitionBy(*group_cols).orderBy("_qb").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_qb", *[
        F.coalesce(F.sum(f"_t_{v}").over(lower), F.lit(0)).alias(f"_o_{v}")
        for v in value_cols])
    within = Window.partitionBy(*group_cols, "_qb").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.withColumns({
        f"_w_{v}": F.coalesce(F.sum(v).over(within), F.lit(0))
        for v in value_cols})
    out = out.join(offsets, [*group_cols, "_qb"])
    return out.withColumns({
        f"{v}_before": F.col(f"_o_{v}") + F.col(f"_w_{v}") for v in value_cols
    }).drop("_qb", *[f"_o_{v}" for v in value_cols],
            *[f"_w_{v}" for v in value_cols])
