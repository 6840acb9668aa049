"""Per-customer aggregates: product variety, profiles, labels and sequences.

Each profile is one ``groupBy("cust_no").agg(...)`` with partial (map-side)
aggregation, so a customer with a very large history is combined across
tasks instead of being gathered whole on one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refillwise.operators.filters import active_flag, inactive_flag
from refillwise.operators.refill import is_remaining


def product_counts(classified: DataFrame) -> DataFrame:
    """Distinct (class, product) pairs per customer; a null product counts."""
    return classified.groupBy("cust_no").agg(
        F.count_distinct(F.struct("product_atc", "pharm_no"))
        .alias("total_products"))


def distinct_values(col: str | Column) -> Column:
    """Distinct non-null values, for columns with few of them per group.

    Unlike several ``count_distinct`` in one aggregate, sets do not multiply
    the rows that are shuffled.
    """
    return F.size(F.collect_set(col)).cast("long")


def affinity_aggregates() -> list[Column]:
    return [
        distinct_values("product_atc").alias("unique_therapeutic_classes"),
        F.count("product_atc").alias("total_products_bought"),
    ]


def with_affinity_score(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "product_affinity_score",
        F.lit(1.0) - F.try_divide(F.lit(1.0),
                                  F.col("unique_therapeutic_classes")))


def product_affinity(classified: DataFrame) -> DataFrame:
    """Distinct classes, class-coded lines and 1 - 1/classes per customer."""
    return with_affinity_score(
        classified.groupBy("cust_no").agg(*affinity_aggregates()))


def most_purchased_classes(lines: DataFrame) -> DataFrame:
    """Every class tied for the most lines of a customer, sorted."""
    per_class = lines.groupBy("cust_no", "product_atc").agg(
        F.count(F.lit(1)).alias("_n"))
    return classes_mode(per_class)


def most_purchased_from_groups(groups: DataFrame) -> DataFrame:
    """The same tied modes from the per-(customer, product, class) line
    counts, so no extra pass over the lines is needed."""
    per_class = groups.groupBy("cust_no", "product_atc").agg(
        F.sum("_lines").alias("_n"))
    return classes_mode(per_class)


def classes_mode(per_class: DataFrame) -> DataFrame:
    return per_class.groupBy("cust_no").agg(
        F.max("_n").alias("_max"),
        F.collect_list(F.struct("_n", "product_atc")).alias("_pairs")
    ).select("cust_no", F.sort_array(F.transform(
        F.filter("_pairs", lambda p: p["_n"] == F.col("_max")),
        lambda p: p["product_atc"])).alias("most_purchased_product"))


def customer_activity_labels(lines: DataFrame, active_days: int = 180,
                             inactive_days: int = 365) -> DataFrame:
    """Per customer with a remaining line: active and inactive training flags.

    Active when any remaining line reports at most ``active_days`` since the
    customer's last order, inactive when any reports more than
    ``inactive_days``; null values count as neither.
    """
    days = F.col("days_since_last_order")
    return lines.where(is_remaining()).groupBy("cust_no").agg(
        F.max(active_flag(days, active_days)).alias("active_flag"),
        F.max(inactive_flag(days, inactive_days)).alias("inactive_flag"))


def recency_target(lines: DataFrame,
                   reference_date: dt.date | str = "2024-07-01") -> DataFrame:
    """Days from each customer's last order to ``reference_date``."""
    ref = F.lit(reference_date).cast("date")
    return (lines.where(is_remaining()).groupBy("cust_no")
            .agg(F.max("transaction_dte").alias("last_order_date"))
            .withColumn("days_since_last_order",
                        F.datediff(ref, F.col("last_order_date"))))


def customer_profile(lines: DataFrame, groups: DataFrame,
                     report: DataFrame) -> DataFrame:
    """Compact profile over remaining, unfilled lines.

    ``lines`` are refill lines (all classified lines), ``groups`` the refill
    trend groups and ``report`` the adherence report. Remaining-line values
    and the affinity values (over every classified line) come from one
    aggregate over the lines; the class mode comes from the group counts.
    """
    rem = is_remaining()

    def r(c):
        return F.when(rem, F.col(c))

    base = lines.groupBy("cust_no").agg(
        F.count_if(rem).alias("_rem"),
        F.max(r("transaction_dte")).alias("last_order_date"),
        F.min(r("transaction_dte")).alias("first_order_date"),
        distinct_values(r("product_atc")).alias("unique_products"),
        F.avg(r("mixed_dot")).alias("avg_mixed_dot"),
        F.stddev_samp(r("mixed_dot")).alias("std_mixed_dot"),
        F.avg(r("days_since_prev")).alias("avg_days_between_orders"),
        *affinity_aggregates()).where(F.col("_rem") > 0)
    base = with_affinity_score(base)
    return (base.join(most_purchased_from_groups(groups), "cust_no", "left")
            .join(report.select("cust_no", F.col("mean_adherence_score")
                                .alias("overall_adherence_score")),
                  "cust_no", "left")
            .select("cust_no", "last_order_date", "first_order_date",
                    "unique_products", "most_purchased_product",
                    "avg_mixed_dot", "std_mixed_dot",
                    "avg_days_between_orders", "overall_adherence_score",
                    "unique_therapeutic_classes", "total_products_bought",
                    "product_affinity_score"))


FILL_EXEMPT = {"cust_no", "pharm_no", "ord_no", "ord_line_no",
               "official_pharmacode", "ART_ANR", "prev_pharm_no",
               "days_since_last_order", "history_pos"}


def fill_numeric_nulls(df: DataFrame, exclude: set[str] | None = None) -> DataFrame:
    """Null to 0 in every numeric column except keys and ``exclude``.

    Strings, dates and timestamps are left as they are.
    """
    skip = FILL_EXEMPT | set(exclude or ())
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]
    return df.fillna(0, subset=cols) if cols else df


def customer_features(lines: DataFrame, groups: DataFrame,
                      counts: DataFrame) -> DataFrame:
    """Model-ready table of 28 features per customer.

    ``lines`` are refill lines (all classified lines); remaining-line values
    are zero-filled inside one aggregate that also yields the affinity
    values over every classified line. ``groups`` gives the class mode and
    ``counts`` the trend counts with their risk columns.
    """
    rem = is_remaining()

    def r(c):
        return F.when(rem, F.col(c))

    def filled(c):
        return F.when(rem, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))

    base = lines.groupBy("cust_no").agg(
        F.count_if(rem).alias("_rem"),
        F.max(r("transaction_dte")).alias("last_order_date"),
        F.min(r("transaction_dte")).alias("first_order_date"),
        F.count(r("transaction_dte")).alias("frequency"),
        distinct_values(r("product_atc")).alias("unique_products"),
        F.avg(filled("mixed_dot")).alias("avg_order_value"),
        F.stddev_samp(filled("mixed_dot")).alias("std_order_value"),
        F.avg(filled("days_since_prev")).alias("avg_days_between_orders"),
        F.stddev_samp(filled("days_since_prev")).alias("std_days_between_orders"),
        F.avg(filled("product_switch_affinity")).alias("avg_switch_affinity"),
        F.stddev_samp(filled("product_switch_affinity")).alias("std_switch_affinity"),
        F.avg(filled("adherence_score")).alias("mean_adherence_score"),
        F.sum(r("early_refill_flag")).cast("long").alias("total_early_refills"),
        F.sum(r("late_refill_flag")).cast("long").alias("total_late_refills"),
        F.median(filled("refill_ratio")).alias("median_refill_ratio"),
        F.stddev_samp(filled("refill_ratio")).alias("std_dev_refill_ratio"),
        *affinity_aggregates(),
    ).where(F.col("_rem") > 0).withColumn(
        "customer_lifetime_days",
        F.datediff("last_order_date", "first_order_date"))
    out = (with_affinity_score(base)
           .join(most_purchased_from_groups(groups), "cust_no", "left")
           .join(counts, "cust_no", "left"))
    return out.select(*CUSTOMER_FEATURE_COLUMNS)


CUSTOMER_FEATURE_COLUMNS = [
    "cust_no", "last_order_date", "first_order_date", "customer_lifetime_days",
    "frequency", "unique_products", "most_purchased_product",
    "avg_order_value", "std_order_value", "avg_days_between_orders",
    "std_days_between_orders", "avg_switch_affinity", "std_switch_affinity",
    "unique_therapeutic_classes", "total_products_bought",
    "product_affinity_score", "mean_adherence_score", "total_early_refills",
    "total_late_refills", "median_refill_ratio", "std_dev_refill_ratio",
    "Improving", "Stable", "Declining", "proportion_improving",
    "proportion_stable", "proportion_declining", "itd_ratio",
    "adherence_risk_score",
]


def customer_behaviour_profile(filled: DataFrame, classified: DataFrame,
                               report: DataFrame) -> DataFrame:
    """The 21-feature behaviour profile per customer over zero-filled lines.

    ``report`` is the adherence report, whose score and spread are the same on
    all lines of a customer.
    """
    rem = filled.where(is_remaining())
    base = rem.groupBy("cust_no").agg(
        F.max("transaction_dte").alias("last_order_date"),
        F.min("transaction_dte").alias("first_order_date"),
        F.count("transaction_dte").alias("frequency"),
        distinct_values("product_atc").alias("unique_products"),
        F.avg("mixed_dot").alias("avg_mixed_dot"),
        F.stddev_samp("mixed_dot").alias("std_mixed_dot"),
        F.avg("days_since_prev").alias("avg_days_between_orders"),
        F.median("days_since_prev").alias("median_days_between_orders"),
        F.stddev_samp("days_since_prev").alias("std_days_between_orders"),
        F.avg("early_refill_flag").alias("avg_early_refill_flag"),
        F.avg("late_refill_flag").alias("avg_late_refill_flag"),
        F.avg("refill_ratio").alias("avg_refill_ratio"),
        F.median("refill_ratio").alias("median_refill_ratio_right"),
        F.avg("product_switch_affinity").alias("avg_switch_affinity"),
    ).withColumn("customer_lifetime_days",
                 F.datediff("last_order_date", "first_order_date"))
    constant = report.select(
        "cust_no", F.coalesce("mean_adherence_score", F.lit(0.0)).alias("overall_adherence_score"),
        F.coalesce("std_dev_refill_ratio", F.lit(0.0)).alias("avg_std_dev_refill_ratio"))
    names = base.columns
    out = base.join(constant, "cust_no", "left").select(
        *names[:names.index("avg_early_refill_flag")], "overall_adherence_score",
        *names[names.index("avg_early_refill_flag"):names.index("avg_switch_affinity")],
        "avg_std_dev_refill_ratio", *names[names.index("avg_switch_affinity"):])
    return (out.join(most_purchased_classes(rem), "cust_no", "left")
            .join(product_affinity(classified), "cust_no", "left"))


def customer_sequences(lines: DataFrame) -> DataFrame:
    """Per customer, aligned lists of its remaining lines in history order.

    Lines are sorted within each customer's day, and the days are then put in
    order and joined, so no task sorts a whole history. History positions are
    unique per customer, so the order does not depend on how rows arrive.
    """
    days = lines.where(is_remaining()).groupBy("cust_no", "transaction_dte").agg(
        F.min("history_pos").alias("first"),
        F.sort_array(F.collect_list(F.struct("history_pos", "transaction_dte", "product_atc", "mixed_dot",
                                             "days_since_prev", "adherence_score"))).alias("day"))
    seq = days.groupBy("cust_no").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("first", "day"))).getField("day")).alias("_s"))
    return seq.select(
        "cust_no",
        F.col("_s.transaction_dte").alias("dates"),
        F.col("_s.product_atc").alias("classes"),
        F.col("_s.mixed_dot").alias("mixed_dot"),
        F.col("_s.days_since_prev").alias("gaps"),
        F.col("_s.adherence_score").alias("scores"))
