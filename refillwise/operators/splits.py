"""Customer-disjoint training splits with exact sizes.

Customers are ordered by a seeded hash of ``cust_no`` and cut by exact rank,
so membership depends only on the seed and the key, never on input order or
partitioning, and split sizes are exact (``randomSplit`` is neither).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.functions.ranking import hash_rank

SPLITS = ("train", "validation", "test")


def split_by_customer(customers: DataFrame, train: float = 0.7,
                      validation: float = 0.2, seed: int = 42) -> DataFrame:
    """(``cust_no``, ``split``) for the distinct customers of ``customers``.

    The first floor(train * n) customers of the seeded order are train, the
    next floor(validation * n) validation and the rest test, with the sizes
    computed in double precision (n = 90 gives 62, 18 and 10).
    """
    ids = customers.select("cust_no").where(F.col("cust_no").isNotNull()).distinct()
    n = ids.select(F.count(F.lit(1)).cast("double")).scalar()
    n_train = F.floor(n * F.lit(train))
    n_val = F.floor(n * F.lit(validation))
    r = F.col("_rank")
    return hash_rank(ids, "cust_no", seed).select(
        "cust_no",
        F.when(r <= n_train, F.lit("train"))
        .when(r <= n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test")).alias("split"))


def split_rows(rows: DataFrame, holdout: float = 0.4, seed: int = 42) -> DataFrame:
    """Two-step hold-out: h = ceil(holdout * n) rows are held out, of which
    the test set gets ceil(h / 2) and validation the rest; the others train.
    """
    ids = rows.select("cust_no").distinct()
    n = ids.select(F.count(F.lit(1)).cast("double")).scalar()
    h = F.ceil(n * F.lit(holdout))
    n_train = n - h
    n_test = F.ceil(h / F.lit(2.0))
    r = F.col("_rank")
    return hash_rank(ids, "cust_no", seed).select(
        "cust_no",
        F.when(r <= n_train, F.lit("train"))
        .when(r <= n_train + n_test, F.lit("test"))
        .otherwise(F.lit("validation")).alias("split"))


def split_sizes(n: int, train: float = 0.7, validation: float = 0.2) -> tuple[int, int, int]:
    """The exact sizes ``split_by_customer`` gives to ``n`` customers."""
    a, b = math.floor(n * train), math.floor(n * validation)
    return a, b, n - a - b


def split_summary(splits: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers and lines per split; lines are counted per customer first,
    so the join is at customer grain."""
    per_cust = lines.groupBy("cust_no").agg(F.count(F.lit(1)).alias("_n"))
    joined = splits.join(per_cust, "cust_no", "left")
    return joined.groupBy("split").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines"))


def class_distribution(table: DataFrame, label: str = "active_flag",
                       by: str = "split") -> DataFrame:
    """Rows per label value in each split."""
    return table.groupBy(by, label).agg(F.count(F.lit(1)).alias("customers"))
