"""Customer purchase histories without one task per customer.

A customer's lines are ordered by ``HISTORY_ORDER``. Ordered windows put a
whole history into one task, which suits most customers, but one care-home
account can hold a large share of all lines. Histories are therefore cut into
parts, ``history_part``: the whole history of a customer with at most
``LARGEST`` lines, one order day of any other customer.

1. the few customers above ``LARGEST`` lines are counted out and broadcast;
2. lines are hash-partitioned once by (``cust_no``, ``history_part``) and
   numbered within the part; predecessors come from ``lag`` there;
3. for the large customers only, a summary of their days (one row per customer
   and order day) carries each day's last line, line count and therapy-day
   totals. A window over it gives every day its previous day's last line and
   the customer-wide totals. It is joined back on the keys that the lines are
   already partitioned by.

Lines without an order day form the first "day" of a customer (missing
dates sort first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.operators.columns import HISTORY_ORDER

DAY = "_day"
PART = "history_part"
# Lines of a customer that one task puts in order at most.
LARGEST = 100_000
# Sorts before every real day number, so lines without a date come first.
NO_DAY = -(2 ** 63)


def day_key(date_col: str = "transaction_dte") -> Column:
    return F.coalesce(F.unix_date(F.col(date_col)).cast("long"),
                      F.lit(NO_DAY))


def history_sort(order: list[str] = HISTORY_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def customer_day_window() -> Window:
    return Window.partitionBy("cust_no").orderBy(PART)


def with_parts(lines: DataFrame, largest: int) -> DataFrame:
    """Add ``_day``, ``_large`` (null for ordinary customers) and ``history_part``."""
    large = (lines.groupBy(F.col("cust_no").alias("_large")).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > largest).select("_large"))
    return (lines.join(F.broadcast(large), F.col("cust_no") == F.col("_large"), "left")
            .withColumn(DAY, day_key())
            .withColumn(PART, F.when(F.col("_large").isNotNull(), F.col(DAY)).otherwise(F.lit(NO_DAY))))


def with_history(lines: DataFrame, carry: dict[str, Column] | None = None,
                 order: list[str] = HISTORY_ORDER, largest: int = LARGEST,
                 keep_part: bool = False) -> DataFrame:
    """Add the customer's previous line and the position in its history.

    Adds ``history_pos`` (1-based), ``prev_pharm_no``, ``prev_product_atc``,
    ``prev_transaction_dte`` and ``days_since_prev`` (whole days; 0 on the
    same day, null on the first line or without both dates) plus
    ``mixed_mean_DOT``, the customer's mean therapy days over all its lines.

    ``carry`` names struct-valued columns that are non-null on some lines; for
    each, ``prev_<name>`` holds the value of the closest earlier line where it
    is non-null (for example the previous line with a known product).

    Histories of more than ``largest`` lines are put in order day by day.
    ``keep_part`` adds ``history_part``, by which the lines stay partitioned.
    """
    carry = carry or {}
    whole = Window.partitionBy("cust_no", PART)
    w = whole.orderBy(DAY, *history_sort(order))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    lines = with_parts(lines, largest).withColumns({f"_c_{k}": v for k, v in carry.items()})
    # Struct comparison orders field by field with nulls first, which is the
    # history order; the day summary therefore needs no window.
    pos = F.struct(*order)
    days = lines.where(F.col("_large").isNotNull()).groupBy("cust_no", PART).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("transaction_dte").alias("_date"),
        F.max_by(F.struct("pharm_no", "product_atc"), pos).alias("_last"),
        F.sum("mixed_dot").alias("_dot_sum"),
        F.count("mixed_dot").alias("_dot_n"),
        *[F.max_by(f"_c_{k}", F.when(F.col(f"_c_{k}").isNotNull(), pos))
          .alias(f"_lc_{k}") for k in carry],
    )
    lines = lines.withColumns({
        "_rn": F.row_number().over(w),
        "_lag": F.lag(F.struct("pharm_no", "product_atc", "transaction_dte")).over(w),
        "_mean": F.avg("mixed_dot").over(whole),
        **{f"_in_{k}": F.last(f"_c_{k}", ignorenulls=True).over(before)
           for k in carry},
    })
    wc = customer_day_window()
    wc_before = wc.rowsBetween(Window.unboundedPreceding, -1)
    wc_all = Window.partitionBy("cust_no")
    days = days.select(
        "cust_no", PART,
        F.lag("_last").over(wc).alias("_pd_last"),
        F.lag("_date").over(wc).alias("_pd_date"),
        F.sum("_n").over(wc_before).alias("_before"),
        F.try_divide(F.sum("_dot_sum").over(wc_all),
                     F.sum("_dot_n").over(wc_all)).alias("_pd_mean"),
        *[F.last(f"_lc_{k}", ignorenulls=True).over(wc_before)
          .alias(f"_pd_{k}") for k in carry],
    )
    first = F.col("_rn") == 1
    out = lines.join(days, ["cust_no", PART], "left")
    prev_date = F.when(first, F.col("_pd_date")).otherwise(F.col("_lag.transaction_dte"))
    out = out.withColumns({
        "mixed_mean_DOT": F.when(F.col("_large").isNull(), F.col("_mean")).otherwise(F.col("_pd_mean")),
        "history_pos": (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rn")).cast("int"),
        "prev_pharm_no": F.when(first, F.col("_pd_last.pharm_no"))
        .otherwise(F.col("_lag.pharm_no")),
        "prev_product_atc": F.when(first, F.col("_pd_last.product_atc"))
        .otherwise(F.col("_lag.product_atc")),
        "prev_transaction_dte": prev_date,
        "days_since_prev": F.datediff(F.col("transaction_dte"), prev_date),
        **{f"prev_{k}": F.coalesce(F.col(f"_in_{k}"), F.col(f"_pd_{k}"))
           for k in carry},
    })
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper, *([] if keep_part else [PART]))
