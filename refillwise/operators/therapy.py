"""Stretches of continued therapy per customer and drug class, and how long they last.

Lines are first reduced to one row per (customer, class, order day), which the
calendar bounds however many lines a customer has. The windows run over those
days, all on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.operators.refill import is_remaining

PAIR = ["cust_no", "product_atc"]
# More days than the calendar holds; keeps absurd supplies within a long.
LONGEST_SUPPLY = 4_000_000.0


def supplied_days(dot: Column | str = "mixed_dot") -> Column:
    """Days a line supplies, begun days included; 0 without a positive finite value."""
    dot = F.col(dot) if isinstance(dot, str) else dot
    return F.when((dot > 0) & (dot < float("inf")),
                  F.ceil(F.least(dot, F.lit(LONGEST_SUPPLY)))).otherwise(0).cast("long")


def therapy_periods(lines: DataFrame, max_gap: int = 180,
                    reference_date: str = "2024-07-01") -> DataFrame:
    """One row per period of therapy of a customer with a drug class.

    An order more than ``max_gap`` days after the previous one of the pair
    starts a new period. ``covered_days`` counts the days before the period's
    last order that its lines supply; supplies that overlap are not carried
    forward. ``stopped`` is 1 when the last order lies more than ``max_gap``
    days before ``reference_date``. Lines without a date or product do not count.
    """
    day = F.unix_date("transaction_dte").cast("long")
    days = (lines.where(is_remaining() & F.col("transaction_dte").isNotNull())
            .groupBy(*PAIR, day.alias("day")).agg(F.max(supplied_days()).alias("supply")))
    history = Window.partitionBy(*PAIR).orderBy("day")
    starts = F.col("day") - F.lag("day").over(history) > max_gap
    days = days.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")) \
        .withColumn("period_no", F.sum("starts").over(history).cast("int"))
    period = Window.partitionBy(*PAIR, "period_no").orderBy("day")
    supplied_until = F.max(F.col("day") + F.col("supply")).over(period)
    covered = F.least(supplied_until, F.lead("day").over(period)) - F.col("day")
    last = F.lead("day").over(period).isNull()
    days = days.withColumn("covered", F.when(last, 0).otherwise(F.greatest(covered, F.lit(0))))
    date = {name: F.date_from_unix_date(F.col(name).cast("int"))
            for name in ("start_date", "last_order_date")}
    length = F.col("last_order_date") - F.col("start_date")
    return days.groupBy(*PAIR, "period_no").agg(
        F.min("day").alias("start_date"), F.max("day").alias("last_order_date"),
        F.count("*").alias("order_days"), F.sum("covered").alias("covered_days")).select(
        *PAIR, "period_no", *(c.alias(name) for name, c in date.items()),
        "order_days", "covered_days",
        F.try_divide(F.col("covered_days").cast("double"), length).alias("proportion_covered"),
        (F.datediff(F.lit(reference_date).cast("date"), date["last_order_date"]) > max_gap)
        .cast("int").alias("stopped"))


def therapy_persistence(periods: DataFrame) -> DataFrame:
    """Share of therapies still running after each duration, per main drug group.

    The product-limit estimate (Kaplan and Meier): periods that are still
    running count as at risk up to their length and never as ended.
    """
    durations = periods.groupBy(
        F.substring("product_atc", 1, 1).alias("atc_group"),
        F.datediff("last_order_date", "start_date").alias("duration_days")).agg(
        F.count("*").alias("periods"), F.sum("stopped").alias("ended"))
    # One row per group and duration: both are bounded by the calendar.
    longer = Window.partitionBy("atc_group").orderBy(F.desc("duration_days"))
    shorter = Window.partitionBy("atc_group").orderBy("duration_days")
    return (durations.withColumn("at_risk", F.sum("periods").over(longer))
            .withColumn("persistence",
                        F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
            .where("ended > 0")
            .select("atc_group", "duration_days", "at_risk", "ended", "persistence"))
