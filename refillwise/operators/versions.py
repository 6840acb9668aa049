"""The current state of order lines that were exported more than once.

Exports repeat lines as plain copies and resend others with corrections. The
version with the latest ``extract_ts`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.operators.columns import FAULT_FAMILIES, FAULT_SLOTS

LINE = ["ord_no", "ord_line_no"]


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest version of every order line, with all its columns as they stand.

    Adds ``first_mixed_dot`` (of the earliest version), ``versions`` (distinct
    export times) and ``exported_rows`` (copies included), replacing columns
    of these names, so that the result can be put through again.
    """
    line = Window.partitionBy(*LINE)
    by_time = line.orderBy("extract_ts")
    return (lines.withColumns({
        "first_mixed_dot": F.first("mixed_dot").over(by_time),
        "versions": F.dense_rank().over(by_time).cast("long"),
        "exported_rows": F.count("*").over(line),
        "_row": F.row_number().over(by_time)})
        .where("_row = exported_rows").drop("_row"))


def complaints() -> Column:
    """The filled complaint slots of an order line as a list."""
    slots = F.array(*(F.struct(F.lit(k).alias("slot"), *(F.col(f"{f}_{k}").alias(f)
                                                         for f in FAULT_FAMILIES))
                      for k in range(1, FAULT_SLOTS + 1)))
    return F.filter(slots, lambda s: F.coalesce(
        *(s[f].cast("string") for f in FAULT_FAMILIES)).isNotNull())


def complaint_log(lines: DataFrame) -> DataFrame:
    """One row per complaint of the current order lines.

    Complaints are gathered into a list before versions are compared, so the
    many empty complaint columns are not shuffled.
    """
    narrow = lines.select(*LINE, "extract_ts", "cust_no", "mixed_dot", complaints().alias("complaints"))
    return (current_lines(narrow).select(*LINE, "cust_no", F.explode("complaints").alias("c"))
            .select(*LINE, "c.slot", "cust_no", *(f"c.{f}" for f in FAULT_FAMILIES)))


def complaint_outcomes(lines: DataFrame, days: int = 180,
                       reference_date: str = "2024-07-01") -> DataFrame:
    """How often customers order again after complaints of each category.

    A case is a day on which a customer ordered, at least ``days`` days before
    the last day of data (the one before ``reference_date``). It is reordered
    when the customer orders again 1 to ``days`` days later. Cases count once
    for each category among their complaints (null is one); those without a
    complaint form the row with ``complained`` false.

    Lines are reduced to distinct categories per customer and day first, so no
    customer brings more rows than the calendar has days and categories.
    """
    def kind(complained: bool, category: Column) -> Column:
        return F.struct(F.lit(complained).alias("complained"), category.alias("fault_cat"))

    kinds = F.transform("complaints", lambda c: kind(True, c["fault_cat"]))
    none = F.array(kind(False, F.lit(None).cast("string")))
    narrow = lines.select(*LINE, "extract_ts", "cust_no", "transaction_dte", "mixed_dot",
                          complaints().alias("complaints"))
    cases = (current_lines(narrow).where("cust_no is not null and transaction_dte is not null")
             .select("cust_no", F.unix_date("transaction_dte").alias("day"),
                     F.inline(F.when(F.size("complaints") > 0, kinds).otherwise(none)))
             .distinct())
    by_day = Window.partitionBy("cust_no").orderBy("day")
    again = F.count("*").over(by_day.rangeBetween(1, days)) > 0
    any_complaint = F.max("complained").over(by_day.rangeBetween(0, 0))
    last_case = F.unix_date(F.lit(reference_date).cast("date")) - days
    return (cases.withColumns({"again": again, "any_complaint": any_complaint})
            .where((F.col("complained") == F.col("any_complaint")) & (F.col("day") < last_case))
            .groupBy("complained", "fault_cat")
            .agg(F.count("*").alias("cases"), F.count_if("again").alias("reordered_cases"))
            .withColumn("reorder_rate", F.col("reordered_cases") / F.col("cases")))
