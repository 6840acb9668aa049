"""Refill gaps, ratios, adherence scores and refill trends.

All line features come from one pass of ``with_history``; per-product
therapy-day medians are a narrow aggregate broadcast back after a size check,
and the 240-day recency cutoff is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.functions.joins import broadcast_if_small
from refillwise.operators.columns import HISTORY_ORDER
from refillwise.operators.history import with_history

PRODUCT_KEYS = ["pharm_no", "product_atc"]
GROUP_KEYS = ["cust_no", "pharm_no", "product_atc"]


def is_remaining() -> Column:
    return F.col("pharm_no").isNotNull()


def product_dot_stats(lines: DataFrame) -> DataFrame:
    """Exact median and mean therapy days per (``pharm_no``, ``product_atc``).

    Runs over remaining lines of all customers; nulls are skipped and the
    median interpolates between the two middle values.
    """
    return (lines.where(F.col("cust_no").isNotNull() & is_remaining())
            .groupBy(*PRODUCT_KEYS)
            .agg(F.median("mixed_dot").alias("median_DOT_per_product"),
                 F.avg("mixed_dot").alias("mean_DOT_per_product")))


def switch_affinity(df: DataFrame) -> DataFrame:
    """How strongly a purchase departs from the customer's previous one.

    ``time_factor`` is the gap over the customer's mean therapy days (0 when
    undefined); the class and product factors are 1 on a change. Their sum
    is ``product_switch_affinity``, 0 on a first line.
    """
    return df.withColumns({
        "time_factor": F.coalesce(
            F.try_divide(F.col("days_since_prev"), F.col("mixed_mean_DOT")),
            F.lit(0.0)),
        "atc_similarity_factor": F.when(
            F.col("product_atc") != F.col("prev_product_atc"), 1)
        .otherwise(0).cast("int"),
        "product_change_factor": F.when(
            F.col("pharm_no") != F.col("prev_pharm_no"), 1)
        .otherwise(0).cast("int"),
    }).withColumn("product_switch_affinity",
                  F.col("time_factor") + F.col("atc_similarity_factor")
                  + F.col("product_change_factor"))


def adherence_columns(early: float = 0.9, late: float = 1.1) -> dict[str, Column]:
    ratio = F.col("refill_ratio")
    return {
        "early_refill_flag": F.when(ratio < early, 1).otherwise(0).cast("int"),
        "late_refill_flag": F.when(ratio > late, 1).otherwise(0).cast("int"),
        "adherence_score": F.lit(1.0) / (F.lit(1.0) + F.abs(ratio - F.lit(1.0))),
    }


def refill_lines(classified: DataFrame, early: float = 0.9,
                 late: float = 1.1, stats: DataFrame | None = None,
                 order: list[str] = HISTORY_ORDER, keep_part: bool = False) -> DataFrame:
    """Every classified line with its history, switching and refill features.

    Adds the columns of ``with_history`` and ``switch_affinity``, the
    product's median and mean therapy days, and for remaining lines (known
    ``pharm_no``) ``prev_median_DOT`` - the median of the customer's previous
    remaining line - ``refill_ratio`` = gap / ``prev_median_DOT`` (null on a
    null or zero divisor), the early and late flags and ``adherence_score``.
    Lines with a null ``pharm_no`` still end the previous gap. ``stats``
    replaces the product medians computed from ``classified`` (for example
    medians over a wider population than the lines being featured). ``order``
    is the history order within a customer; ``keep_part`` is that of
    ``with_history``.
    """
    stats = broadcast_if_small(
        product_dot_stats(classified) if stats is None else stats, persist=True)
    lines = classified.join(stats, PRODUCT_KEYS, "left")
    carry = {"rem": F.when(is_remaining(), F.struct(
        F.col("median_DOT_per_product").alias("m")))}
    lines = with_history(lines, carry=carry, order=order, keep_part=keep_part)
    lines = switch_affinity(lines).withColumn(
        "prev_median_DOT", F.when(is_remaining(), F.col("prev_rem.m")))
    lines = lines.drop("prev_rem").withColumn(
        "refill_ratio", F.when(is_remaining(), F.try_divide(
            F.col("days_since_prev"), F.col("prev_median_DOT"))))
    return lines.withColumns(adherence_columns(early, late))


def recent_cutoff(lines: DataFrame, days: int = 240) -> Column:
    """Latest remaining order day minus ``days``, as a scalar subquery."""
    latest = (lines.where(F.col("cust_no").isNotNull() & is_remaining())
              .select(F.max("transaction_dte")))
    return F.date_sub(latest.scalar(), days)


def recent_lines(lines: DataFrame, days: int = 240) -> DataFrame:
    """Remaining lines dated on or after the latest date minus ``days``."""
    rem = lines.where(F.col("cust_no").isNotNull() & is_remaining())
    return rem.where(F.col("transaction_dte") >= recent_cutoff(lines, days))


def refill_trend_groups(lines: DataFrame, recent_days: int = 240,
                        classified: DataFrame | None = None,
                        cutoff: Column | None = None) -> DataFrame:
    """Mean refill gap per customer, product and class, overall and recent.

    ``refill_trend`` is 1 (Improving) when the recent mean is below the
    overall one, -1 (Declining) when above, else 0 (Stable, also when either
    is null). ``_lines`` is the group's line count. The cutoff is taken from
    ``classified`` when given (a cheaper plan than the refill lines), or is
    ``cutoff``, which may differ between lines.
    """
    rem = lines.where(is_remaining())
    if cutoff is None:
        cutoff = recent_cutoff(classified if classified is not None else lines, recent_days)
    gap = F.col("days_since_prev")
    groups = rem.groupBy(*GROUP_KEYS).agg(
        F.avg(gap).alias("mean_refill_gap_overall"),
        F.avg(F.when(F.col("transaction_dte") >= cutoff, gap))
        .alias("mean_refill_gap_recent"),
        F.count(F.lit(1)).alias("_lines"))
    recent, overall = F.col("mean_refill_gap_recent"), F.col("mean_refill_gap_overall")
    return groups.withColumn(
        "refill_trend",
        F.when(recent < overall, 1).when(recent > overall, -1)
        .otherwise(0).cast("int"))


def refill_trends(lines: DataFrame, recent_days: int = 240) -> DataFrame:
    return refill_trend_groups(lines, recent_days).select(
        *GROUP_KEYS, "mean_refill_gap_overall", "mean_refill_gap_recent",
        "refill_trend")


def adherence_report(lines: DataFrame) -> DataFrame:
    """Per customer: mean score, early and late counts, ratio median and spread.

    Aggregates skip nulls; the sample deviation of fewer than two ratios is
    null. Partial aggregation keeps a large customer from landing whole on
    one task.
    """
    return customer_adherence(lines.where(is_remaining()))


def customer_adherence(rem: DataFrame) -> DataFrame:
    """The adherence report of lines that are all remaining ones."""
    return rem.groupBy("cust_no").agg(
        F.avg("adherence_score").alias("mean_adherence_score"),
        F.sum("early_refill_flag").cast("long").alias("total_early_refills"),
        F.sum("late_refill_flag").cast("long").alias("total_late_refills"),
        F.median("refill_ratio").alias("median_refill_ratio"),
        F.stddev_samp("refill_ratio").alias("std_dev_refill_ratio"))
