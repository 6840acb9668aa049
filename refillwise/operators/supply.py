"""What customers have at home: medicine left per therapy, and classes taken together.

Both jobs start from the current version of every order line and reduce it to
one row per (customer, class, order day), which the calendar and the catalogue
bound however many lines a customer has. Lines without a customer, without both
class codes, without a positive finite number of therapy days or dated on or
after the reference date supply nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.operators.enrich import derive_product_atc
from refillwise.operators.filters import filter_classified
from refillwise.operators.therapy import PAIR, supplied_days
from refillwise.operators.versions import LINE, current_lines

REFERENCE_DATE = "2024-07-01"


def day_number(date: str) -> Column:
    return F.unix_date(F.lit(date).cast("date")).cast("long")


def as_date(day: str) -> Column:
    return F.date_from_unix_date(F.col(day).cast("int")).alias(day)


def supplying_lines(lines: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Customer, class, order day (as a number) and days supplied of current lines."""
    current = current_lines(lines.select(
        *LINE, "extract_ts", "cust_no", "transaction_dte", "product_atc_who",
        "product_atc_ephmra", "mixed_dot"))
    supply = derive_product_atc(filter_classified(current)).select(
        *PAIR, F.unix_date("transaction_dte").cast("long").alias("day"),
        supplied_days().alias("supply"))
    return supply.where(F.col("cust_no").isNotNull() & (F.col("supply") > 0)
                        & (F.col("day") < day_number(reference_date)))


def refill_due_list(lines: DataFrame, reference_date: str = REFERENCE_DATE,
                    ended_after: int = 180) -> DataFrame:
    """Days that each running therapy is still supplied, from ``reference_date`` on.

    Packs bought early are used after those at hand. Supply thus ends at the
    latest of all order days plus everything bought from that day on.
    ``days_left`` is negative when that day has passed; therapies that ran out
    more than ``ended_after`` days ago are left out.
    """
    days = supplying_lines(lines, reference_date).groupBy(*PAIR, "day").agg(
        F.sum("supply").alias("supply"))
    from_day_on = Window.partitionBy(*PAIR).orderBy(F.desc("day"))
    ends = days.withColumn("end", F.col("day") + F.sum("supply").over(from_day_on))
    return ends.groupBy(*PAIR).agg(
        F.max("day").alias("last_order_date"), F.count("*").alias("order_days"),
        (F.max("end") - day_number(reference_date)).alias("days_left")).where(
        F.col("days_left") >= -ended_after).select(
        *PAIR, as_date("last_order_date"), "order_days", "days_left")


def supplied_stretches(lines: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Longest runs of supplied days per customer and class: ``start`` to before ``end``.

    Overlapping supply is not carried forward.
    """
    days = supplying_lines(lines, reference_date).groupBy(*PAIR, "day").agg(
        F.least(F.col("day") + F.max("supply"), day_number(reference_date)).alias("end"))
    history = Window.partitionBy(*PAIR).orderBy("day")
    before = F.max("end").over(history.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("day") > before, F.lit(True)).cast("int")
    return (days.withColumn("starts", starts)
            .withColumn("stretch", F.sum("starts").over(history))
            .groupBy(*PAIR, "stretch").agg(F.min("day").alias("start"), F.max("end").alias("end"))
            .drop("stretch"))


def medication_timeline(lines: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """One row per customer and run of days on which the same classes are supplied.

    A customer's runs change exactly where a stretch of some class starts or
    ends. Each stretch is cut at those days, so the rows that are grouped are as
    many as the classes in the result.
    """
    stretches = supplied_stretches(lines, reference_date)
    changes = (stretches.select("cust_no", F.explode(F.array("start", "end")).alias("day"))
               .groupBy("cust_no").agg(F.sort_array(F.collect_set("day")).alias("changes")))
    within = F.filter(F.arrays_zip(
        F.col("changes").alias("start_date"),
        F.slice("changes", 2, F.size("changes")).alias("next")),
        lambda run: (run["start_date"] >= F.col("start")) & (run["start_date"] < F.col("end")))
    runs = stretches.join(changes, "cust_no").select("cust_no", "product_atc", F.inline(within))
    return (runs.groupBy("cust_no", "start_date", (F.col("next") - 1).alias("end_date"))
            .agg(F.sort_array(F.collect_list("product_atc")).alias("product_atcs"))
            .select("cust_no", as_date("start_date"), as_date("end_date"), "product_atcs",
                    F.size("product_atcs").alias("classes")))
