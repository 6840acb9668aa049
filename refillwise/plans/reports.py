"""Line- and customer-level reports over one data folder.

Each function takes a session and a folder holding the ``order_lines``,
``articles``, ``molecules`` and ``order_extract_lines`` tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillwise.functions.text import (clean_company_name, distinct_cleaned,
                                       normalize_baseproduct)
from refillwise.operators import customers as cust
from refillwise.operators import filters, refill, supply, therapy, trends, versions
from refillwise.operators.columns import LINE_KEYS, HISTORY_ORDER
from refillwise.operators.enrich import (classified_lines,
                                         dimension_key_check,
                                         enrichment_row_counts)
from refillwise.operators.history import history_sort
from refillwise.plans.frames import RefillFrames
from refillwise.session import work_dir
from refillwise.sources.extract import parse_export_lines
from refillwise.sources.tables import (read_articles, read_extract_lines,
                                       read_molecules, read_order_lines)

LINE_ID = LINE_KEYS + ["transaction_dte"]


# --- order-line filters -----------------------------------------------------

def activity_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its active and inactive flag."""
    lines = read_order_lines(spark, data_dir)
    return filters.activity_labels(lines).select(
        *LINE_KEYS, "days_since_last_order", "active_flag", "inactive_flag")


def cohort_lines_report(spark: SparkSession, data_dir: str,
                        start_date: dt.date | str | None = "2022-01-01",
                        adr_typ: str | None = "PRIV") -> DataFrame:
    lines = read_order_lines(spark, data_dir)
    return filters.filter_cohort(lines, start_date, adr_typ).select(
        *LINE_ID, "adr_typ")


def segment_lines_report(spark: SparkSession, data_dir: str,
                         segment: str | None = "140:Diabetes") -> DataFrame:
    lines = read_order_lines(spark, data_dir)
    return filters.filter_segment(lines, segment).select(
        *LINE_ID, "product_segment")


def excluded_type_lines_report(spark: SparkSession, data_dir: str,
                               segment: str | None = "140:Diabetes",
                               product_type: str = "OTC") -> DataFrame:
    lines = filters.filter_segment(read_order_lines(spark, data_dir), segment)
    return filters.exclude_product_type_customers(lines, product_type).select(
        *LINE_ID, "product_type")


def pruned_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.prune_columns(read_order_lines(spark, data_dir))


# --- names ------------------------------------------------------------------

def company_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_order_lines(spark, data_dir)
    return distinct_cleaned([("product_company", lines),
                             ("main_supplier", lines)],
                            clean_company_name, "cleaned")


def baseproduct_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_order_lines(spark, data_dir)
    mols = read_molecules(spark, data_dir)
    return distinct_cleaned([("product_basename", lines), ("mol_text", mols)],
                            normalize_baseproduct, "normalized")


# --- enrichment -------------------------------------------------------------

def classified_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified_lines(read_order_lines(spark, data_dir),
                            read_articles(spark, data_dir),
                            read_molecules(spark, data_dir))


def enrichment_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment_row_counts(read_order_lines(spark, data_dir),
                                 read_articles(spark, data_dir),
                                 read_molecules(spark, data_dir))


def dimension_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_key_check(read_order_lines(spark, data_dir),
                               read_articles(spark, data_dir),
                               read_molecules(spark, data_dir))


def previous_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = RefillFrames.load(spark, data_dir).lines
    return lines.select(*LINE_ID, "pharm_no", "product_atc", "prev_pharm_no",
                        "prev_product_atc", "prev_transaction_dte",
                        "days_since_prev")


def switch_affinity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = RefillFrames.load(spark, data_dir).lines
    zero = F.lit(0.0)
    return lines.select(*LINE_ID, "mixed_mean_DOT", "time_factor",
                        "atc_similarity_factor", "product_change_factor",
                        "product_switch_affinity",
                        (F.coalesce("mixed_dot", zero) - F.coalesce("mixed_mean_DOT", zero))
                        .alias("normalized_mixed_DOT"))


def sort_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = RefillFrames.load(spark, data_dir).lines
    return lines.select(*LINE_ID, "history_pos")


def head_lines_report(spark: SparkSession, data_dir: str,
                      n: int = 10_000) -> DataFrame:
    """The first ``n`` remaining lines by customer, then history order.

    The sort is a top-k (``limit`` over ``orderBy``), so only ``n`` rows per
    task reach the final merge; positions are numbered over those ``n``.
    """
    frames = RefillFrames.load(spark, data_dir)
    order = [F.col("cust_no").asc_nulls_first(), *history_sort(HISTORY_ORDER)]
    head = frames.classified.where(refill.is_remaining()).orderBy(*order).limit(n)
    return head.withColumn(
        "global_pos", F.row_number().over(Window.orderBy(*order)).cast("long")
    ).select(*LINE_ID, "global_pos")


def product_dot_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return refill.product_dot_stats(RefillFrames.load(spark, data_dir).classified)


def product_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.product_counts(RefillFrames.load(spark, data_dir).classified)


def product_affinity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.product_affinity(RefillFrames.load(spark, data_dir).classified)


def refill_ratio_flags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rem = RefillFrames.load(spark, data_dir).remaining
    return rem.select(*LINE_ID, "pharm_no", "product_atc", "days_since_prev",
                      "prev_median_DOT", "refill_ratio", "early_refill_flag",
                      "late_refill_flag", "adherence_score")


def recent_lines_report(spark: SparkSession, data_dir: str,
                        days: int = 240) -> DataFrame:
    classified = RefillFrames.load(spark, data_dir).classified
    return refill.recent_lines(classified, days).select(
        *LINE_ID, "pharm_no", "product_atc")


def refill_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return refill.refill_trends(RefillFrames.load(spark, data_dir).lines)


def refill_adherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RefillFrames.load(spark, data_dir).report


def composite_adherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = RefillFrames.load(spark, data_dir)
    return trends.composite_adherence(fr.groups, fr.report)


def trend_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_summary(RefillFrames.load(spark, data_dir).groups)


def trend_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_counts(RefillFrames.load(spark, data_dir).groups)


def adherence_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RefillFrames.load(spark, data_dir).counts.select(
        "cust_no", "proportion_improving", "proportion_stable",
        "proportion_declining", "itd_ratio", "adherence_risk_score")


def dominant_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = trends.trend_counts(RefillFrames.load(spark, data_dir).groups)
    return trends.dominant_trend(counts).select(
        "cust_no", "dominant_refill_trend", "improving_flag",
        "declining_flag", "stable_flag")


def trend_flag_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = trends.trend_counts(RefillFrames.load(spark, data_dir).groups)
    return trends.trend_flag_counts(counts)


# --- customers --------------------------------------------------------------

def customer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RefillFrames.load(spark, data_dir).profile


def customer_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RefillFrames.load(spark, data_dir).customer_features


def customer_sequences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_sequences(RefillFrames.load(spark, data_dir).lines)


def customer_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RefillFrames.load(spark, data_dir).labels


def recency_target_report(spark: SparkSession, data_dir: str,
                          reference_date: str = "2024-07-01") -> DataFrame:
    return cust.recency_target(RefillFrames.load(spark, data_dir).lines,
                               reference_date)


# --- therapies --------------------------------------------------------------

def therapy_periods_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each customer kept to a drug class, and how much was supplied."""
    return therapy.therapy_periods(RefillFrames.load(spark, data_dir).classified)


def therapy_persistence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of therapies still running after each duration, per drug group."""
    return therapy.therapy_persistence(therapy_periods_report(spark, data_dir))


def refill_due_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of medicine left per customer and drug class at the extract date."""
    return supply.refill_due_list(read_order_lines(spark, data_dir))


def medication_timeline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which drug classes each customer was supplied with at the same time."""
    return supply.medication_timeline(read_order_lines(spark, data_dir))


# --- segments and switching -------------------------------------------------

def product_switch_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-to-class moves between a customer's consecutive lines."""
    lines = RefillFrames.load(spark, data_dir).lines
    moves = lines.where(F.col("prev_product_atc").isNotNull()
                        & F.col("product_atc").isNotNull()
                        & (F.col("prev_product_atc") != F.col("product_atc")))
    return moves.groupBy("prev_product_atc", "product_atc").agg(
        F.count(F.lit(1)).alias("switches"),
        F.count_distinct("cust_no").alias("customers"))


def segment_refill_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining lines per segment by their group's refill trend.

    Lines are first reduced to (customer, product, class, segment) counts and
    score sums, which are joined to the per-group trend; the line table itself
    is not shuffled again.
    """
    fr = RefillFrames.load(spark, data_dir)
    keys = refill.GROUP_KEYS
    per_seg = fr.remaining.groupBy(*keys, "product_segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("adherence_score").alias("_score_sum"),
        F.count("adherence_score").alias("_score_n"))
    joined = per_seg.join(fr.groups.select(*keys, "refill_trend"), keys, "left")
    n = F.col("_n")
    return joined.groupBy("product_segment").agg(
        F.sum(n).cast("long").alias("lines"),
        *[F.coalesce(F.sum(F.when(F.col("refill_trend") == k, n)), F.lit(0))
          .cast("long").alias(f"{name}_lines")
          for k, name in ((1, "improving"), (0, "stable"), (-1, "declining"))],
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n"))
        .alias("mean_adherence_score"))


def segment_activity_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = RefillFrames.load(spark, data_dir)
    buyers = fr.remaining.select("product_segment", "cust_no").distinct()
    joined = buyers.join(fr.labels, "cust_no", "left")
    return joined.groupBy("product_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("active_flag") == 1).alias("active_customers"),
        F.count_if(F.col("inactive_flag") == 1).alias("inactive_customers"))


# --- approximate aggregates -------------------------------------------------

def approx_customers_by_segment_report(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    lines = read_order_lines(spark, data_dir).where(F.col("cust_no").isNotNull())
    return lines.groupBy("product_segment").agg(
        F.approx_count_distinct("cust_no", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_product_dot_median_report(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    rem = RefillFrames.load(spark, data_dir).classified.where(refill.is_remaining())
    return rem.groupBy(*refill.PRODUCT_KEYS).agg(
        F.percentile_approx("mixed_dot", 0.5, accuracy).alias("approx_median_DOT"),
        F.count("mixed_dot").alias("count_DOT"))


def approx_refill_ratio_quantiles_report(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    rem = RefillFrames.load(spark, data_dir).remaining \
        .where(F.col("refill_ratio").isNotNull())
    q = F.percentile_approx("refill_ratio", [0.25, 0.5, 0.75], accuracy)
    return rem.groupBy("product_segment").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("ratios")).select(
        "product_segment", F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "ratios")


# --- corrected exports and complaints ---------------------------------------

def current_order_lines_report(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the current version of every order line; return its key figures.

    The written table holds all columns. Without ``out_dir`` it goes to a new
    folder under the shared working folder.
    """
    path = out_dir or work_dir(spark, "current-order-lines")
    versions.current_lines(read_order_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select(
        *versions.LINE, "extract_ts", "cust_no", "transaction_dte", "pharm_no", "mixed_dot",
        "first_mixed_dot", "versions", "exported_rows")


def complaint_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint about an order line as a row of its own."""
    return versions.complaint_log(read_order_lines(spark, data_dir))


def complaint_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers order again after a complaint, and without one."""
    return versions.complaint_outcomes(read_order_lines(spark, data_dir))


# --- export ingest ----------------------------------------------------------

def ingest_order_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order-line rows parsed from the raw export text lines."""
    return parse_export_lines(read_extract_lines(spark, data_dir))
