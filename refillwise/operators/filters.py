"""Projections and row filters over order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.operators.columns import PRUNED_COLUMNS


def prune_columns(df: DataFrame, keep_first: int = 197,
                  drop: list[str] | None = None) -> DataFrame:
    """Keep the first ``keep_first`` columns, then drop the unused ones.

    The dropped names default to the complaint records, status flags and
    unused measures; names that are absent are ignored.
    """
    drop = PRUNED_COLUMNS if drop is None else drop
    kept = df.columns[:keep_first]
    dropped = set(drop)
    return df.select(*[F.col(f"`{c}`") for c in kept if c not in dropped])


def segment_is_all(segment: str | None) -> bool:
    return segment is None or segment == "" or segment.lower() == "all"


def filter_segment(df: DataFrame, segment: str | None,
                   column: str = "product_segment") -> DataFrame:
    """Keep exact matches of one product segment.

    ``None``, an empty string or ``"all"`` in any case keeps every row.
    """
    if segment_is_all(segment):
        return df
    return df.where(F.col(column) == F.lit(segment))


def filter_cohort(df: DataFrame, start_date: dt.date | str | None = None,
                  adr_typ: str | None = None) -> DataFrame:
    """Keep lines dated on or after ``start_date`` and of one address type.

    A ``None`` parameter sets no condition on its column; null values fail a
    set condition.
    """
    if start_date is not None:
        df = df.where(F.col("transaction_dte") >= F.lit(start_date).cast("date"))
    if adr_typ is not None:
        df = df.where(F.col("adr_typ") == F.lit(adr_typ))
    return df


def filter_classified(df: DataFrame) -> DataFrame:
    """Keep lines that carry both a WHO and an EPHMRA class code."""
    return df.where(F.col("product_atc_who").isNotNull()
                    & F.col("product_atc_ephmra").isNotNull())


def exclude_product_type_customers(df: DataFrame, product_type: str,
                                   column: str = "product_type") -> DataFrame:
    """Remove every line of a customer that has a line of ``product_type``.

    Only the rows of ``df`` count, so callers filter to a segment first.
    Lines without a customer are never removed.
    """
    buyers = (df.where(F.col(column) == F.lit(product_type))
              .where(F.col("cust_no").isNotNull())
              .select("cust_no").distinct())
    return df.join(buyers, "cust_no", "left_anti")


def filter_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep the lines of the listed customers (semi join on ``cust_no``)."""
    return df.join(customers.select("cust_no"), "cust_no", "left_semi")


def active_flag(days: Column, active_days: int = 180) -> Column:
    return F.when(days <= active_days, 1).otherwise(0).cast("int")


def inactive_flag(days: Column, inactive_days: int = 365) -> Column:
    return F.when(days > inactive_days, 1).otherwise(0).cast("int")


def activity_labels(df: DataFrame, active_days: int = 180,
                    inactive_days: int = 365,
                    column: str = "days_since_last_order") -> DataFrame:
    """Add ``active_flag`` (days <= 180) and ``inactive_flag`` (days > 365).

    Both are 0 between the thresholds and for a null day count.
    """
    days = F.col(column)
    return df.withColumns({
        "active_flag": active_flag(days, active_days),
        "inactive_flag": inactive_flag(days, inactive_days),
    })
