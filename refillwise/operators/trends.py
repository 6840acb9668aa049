"""Customer-level trend counts, risk scores and dominant trends.

Everything here is computed from the per-group trend table (one row per
customer, product and class with its line count), never by joining the
trend back onto every line: a customer's I, S and D are sums of group line
counts, so no line-level shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREND_LABELS = {1: "Improving", 0: "Stable", -1: "Declining"}


def trend_counts(groups: DataFrame, inflate: bool = False) -> DataFrame:
    """Per customer, ``Improving``, ``Stable`` and ``Declining`` line counts.

    ``inflate=True`` multiplies each count by the customer's line count, as
    when a per-customer list is joined to every line before it is exploded.
    """
    n = F.col("_lines")
    counts = groups.groupBy("cust_no").agg(
        *[F.coalesce(F.sum(F.when(F.col("refill_trend") == k, n)), F.lit(0))
          .cast("long").alias(label) for k, label in TREND_LABELS.items()],
        F.sum(n).cast("long").alias("_total"))
    if inflate:
        counts = counts.withColumns({
            label: F.col(label) * F.col("_total")
            for label in TREND_LABELS.values()})
    return counts.drop("_total")


def trend_summary(groups: DataFrame) -> DataFrame:
    """Per customer, a sorted list of (``refill_trend``, ``count``) pairs."""
    per_trend = groups.groupBy("cust_no", "refill_trend").agg(
        F.sum("_lines").cast("long").alias("count"))
    return per_trend.groupBy("cust_no").agg(F.sort_array(F.collect_list(
        F.struct("refill_trend", "count"))).alias("refill_trend_summary"))


def adherence_risk(counts: DataFrame) -> DataFrame:
    """Trend proportions, improving-to-declining ratio and the risk score."""
    i, s, d = (F.col(x).cast("double") for x in TREND_LABELS.values())
    n = i + s + d
    return counts.withColumns({
        "proportion_improving": i / n,
        "proportion_stable": s / n,
        "proportion_declining": d / n,
        "itd_ratio": i / (d + F.lit(1.0)),
    }).withColumn(
        "adherence_risk_score",
        F.col("proportion_declining") + F.lit(0.5) * F.col("proportion_stable")
        - F.lit(0.5) * F.col("proportion_improving"))


def dominant_trend(counts: DataFrame) -> DataFrame:
    """The dominant trend label and its one-hot flags.

    Improving when it beats both others; otherwise Declining when it beats
    Stable; otherwise Stable (so I = D > S is Declining).
    """
    i, s, d = (F.col(x) for x in TREND_LABELS.values())
    label = (F.when((i > s) & (i > d), F.lit("Improving"))
             .when(d > s, F.lit("Declining")).otherwise(F.lit("Stable")))
    return counts.withColumn("dominant_refill_trend", label).withColumns({
        f"{name.lower()}_flag": (F.col("dominant_refill_trend") == name)
        .cast("int") for name in ("Improving", "Declining", "Stable")})


def trend_flag_counts(counts: DataFrame) -> DataFrame:
    """Line totals of the dominant-trend flags and the customer's risk.

    Each total is the customer's line count for the dominant trend's flag
    and 0 for the others.
    """
    flagged = dominant_trend(adherence_risk(counts))
    total = F.col("Improving") + F.col("Stable") + F.col("Declining")
    return flagged.select(
        "cust_no",
        (F.col("improving_flag") * total).cast("long")
        .alias("num_improving_products"),
        (F.col("declining_flag") * total).cast("long")
        .alias("num_declining_products"),
        (F.col("stable_flag") * total).cast("long")
        .alias("num_stable_products"),
        F.col("adherence_risk_score").alias("avg_adherence_risk_score"))


def composite_adherence(groups: DataFrame, report: DataFrame) -> DataFrame:
    """Adherence discounted by recent-versus-overall gap drift, per customer.

    A line's composite is the customer's mean adherence score over
    (1 + |recent - overall|) of its group; the customer mean over lines is a
    line-count-weighted mean of the group values, skipping null composites.
    """
    drift = F.abs(F.col("mean_refill_gap_recent")
                  - F.col("mean_refill_gap_overall"))
    composite = F.col("mean_adherence_score") / (F.lit(1.0) + drift)
    joined = groups.join(report.select("cust_no", "mean_adherence_score"),
                         "cust_no", "left").withColumn("_c", composite)
    n = F.col("_lines")
    return joined.groupBy("cust_no").agg(
        F.try_divide(F.sum(F.col("_c") * n),
                     F.sum(F.when(F.col("_c").isNotNull(), n)))
        .alias("mean_composite_adherence_score"))
