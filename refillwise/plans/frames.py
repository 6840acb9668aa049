"""Shared lazy frames of one input: classified lines, refill lines, trends.

``RefillFrames`` builds each intermediate once per job and hands out the
same lazy DataFrame to every consumer, so the physical plan of a job reuses
exchanges instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from refillwise.operators import customers as cust
from refillwise.operators import refill, trends
from refillwise.operators.enrich import classify_lines
from refillwise.operators.history import PART
from refillwise.session import work_dir
from refillwise.sources.tables import (read_articles, read_molecules,
                                       read_order_lines)

# What the customer tables read of the refill lines.
CUSTOMER_LINE_COLUMNS = [
    "cust_no", "pharm_no", "product_atc", "transaction_dte", "mixed_dot",
    "days_since_prev", "product_switch_affinity", "refill_ratio",
    "early_refill_flag", "late_refill_flag", "adherence_score",
    "days_since_last_order",
]


class RefillFrames:
    """Lazy building blocks over one set of order lines and dimensions."""

    def __init__(self, order_lines: DataFrame, articles: DataFrame,
                 molecules: DataFrame, recent_days: int = 240):
        self.order_lines = order_lines
        self.articles = articles
        self.molecules = molecules
        self.recent_days = recent_days

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, **kwargs) -> "RefillFrames":
        return cls(read_order_lines(spark, data_dir),
                   read_articles(spark, data_dir),
                   read_molecules(spark, data_dir), **kwargs)

    def materialized(self, drop: list[str] | tuple = (),
                     keep: list[str] | None = None) -> "RefillFrames":
        """A copy whose refill lines are written once to the shared working folder.

        For jobs that read the featured lines more than once (trend groups,
        reports, customer aggregates and the lines themselves): histories are
        worked out once, and each later reader scans its own columns only.
        ``drop`` leaves columns out; ``keep`` names the only ones to write.
        """
        out = RefillFrames(self.order_lines, self.articles, self.molecules,
                           self.recent_days)
        spark = self.order_lines.sparkSession
        path = work_dir(spark, "refill-lines")
        lines = self.parted_lines.drop(*drop)
        (lines.select(*keep) if keep else lines).write.parquet(path)
        out.__dict__["parted_lines"] = spark.read.parquet(path)
        out.__dict__["classified"] = out.lines
        return out

    @cached_property
    def classified(self) -> DataFrame:
        return classify_lines(self.order_lines, self.articles, self.molecules)

    @cached_property
    def parted_lines(self) -> DataFrame:
        """The refill lines with ``history_part``."""
        return refill.refill_lines(self.classified, keep_part=True)

    @cached_property
    def lines(self) -> DataFrame:
        return self.parted_lines.drop(PART)

    @cached_property
    def remaining(self) -> DataFrame:
        return self.lines.where(refill.is_remaining())

    @cached_property
    def groups(self) -> DataFrame:
        return refill.refill_trend_groups(self.lines, self.recent_days,
                                          self.classified)

    @cached_property
    def counts(self) -> DataFrame:
        return trends.adherence_risk(trends.trend_counts(self.groups))

    @cached_property
    def report(self) -> DataFrame:
        return refill.adherence_report(self.lines)

    @cached_property
    def labels(self) -> DataFrame:
        return cust.customer_activity_labels(self.lines)

    @cached_property
    def customer_features(self) -> DataFrame:
        return cust.customer_features(self.lines, self.groups, self.counts)

    @cached_property
    def profile(self) -> DataFrame:
        return cust.customer_profile(self.lines, self.groups, self.report)
