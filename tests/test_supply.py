"""Medicine left, classes taken together and orders after complaints on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from refillwise.operators import supply, versions

SCHEMA = ("ord_no long, cust_no long, transaction_dte date, product_atc_ephmra string, "
          "mixed_dot double, fault_cat_1 string, fault_src_2 string")


def order_lines(spark, *rows):
    """Made-up order lines of one line each: customer, date, class, therapy days, complaints."""
    filled = [(i, *row, *[None] * (6 - len(row))) for i, row in enumerate(rows)]
    lines = spark.createDataFrame(filled, SCHEMA).withColumns({
        "ord_line_no": F.lit(1), "extract_ts": F.timestamp_seconds(F.lit(1)),
        "product_atc_who": F.col("product_atc_ephmra")})
    rest = {f"{f}_{k}": F.lit(None).cast("string") for f in versions.FAULT_FAMILIES
            for k in range(1, versions.FAULT_SLOTS + 1) if f"{f}_{k}" not in lines.columns}
    return lines.withColumns(rest)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, x) for x in r])


def test_packs_bought_early_are_used_later(spark):
    june = [dt.date(2024, 6, n) for n in range(1, 31)]
    lines = order_lines(
        spark, (1, june[0], "A10BA0", 30.0), (1, june[10], "A10BA0", 30.0), (2, june[0], "A10BA0", 10.0),
        (3, dt.date(2023, 12, 1), "C", 33.0), (4, dt.date(2023, 12, 1), "C", 32.0),
        (5, dt.date(2020, 1, 1), "C", 5.0), (5, june[29], "C", 0.5), (5, june[29], "C", 1.5),
        (6, june[0], "C", float("nan")), (6, june[0], "C", float("inf")), (6, june[0], "C", 0.0),
        (6, dt.date(2024, 7, 1), "C", 9.0), (None, june[0], "C", 9.0), (6, june[0], None, 9.0), (6, None, "C", 9.0))
    want = [(1, "A10BA0", june[10], 2, 30), (2, "A10BA0", june[0], 1, -20),
            (3, "C", dt.date(2023, 12, 1), 1, -180), (5, "C", june[29], 2, 2)]
    assert rows(supply.refill_due_list(lines)) == want
    assert rows(supply.refill_due_list(lines.unionAll(lines))) == want
    assert supply.refill_due_list(lines.limit(0)).count() == 0


def test_runs_change_with_the_classes(spark):
    march = [dt.date(2024, 3, n) for n in range(1, 32)]
    lines = order_lines(
        spark, (1, march[0], "a", 10.0), (1, march[5], "b", 10.0),
        # Touching and overlapping supply of one class is one run, a gap parts it.
        (2, march[0], "a", 3.0), (2, march[3], "a", 9.5), (2, march[4], "a", 1.0), (2, march[20], "a", 1.0),
        (3, dt.date(2024, 6, 30), "b", 90.0), (3, dt.date(2024, 6, 30), "B", 90.0))
    assert rows(supply.medication_timeline(lines)) == [
        (1, march[0], march[4], ["a"], 1), (1, march[5], march[9], ["a", "b"], 2),
        (1, march[10], march[14], ["b"], 1),
        (2, march[0], march[12], ["a"], 1), (2, march[20], march[20], ["a"], 1),
        (3, dt.date(2024, 6, 30), dt.date(2024, 6, 30), ["B", "b"], 2)]
    assert supply.medication_timeline(lines.limit(0)).count() == 0


def test_cases_count_once_for_each_category(spark):
    day = dt.date(2023, 1, 1)
    lines = order_lines(
        spark, (1, day, "a", 1.0, "late"), (1, day, "a", 1.0, "late", "shop"), (1, day, "a", 1.0),
        (1, day + dt.timedelta(180), "a", 1.0), (2, day, "a", 1.0), (2, day + dt.timedelta(181), "a", 1.0),
        (3, dt.date(2024, 1, 3), "a", 1.0, "late"), (None, day, "a", 1.0, "late"), (4, None, "a", 1.0, "late"))
    assert rows(versions.complaint_outcomes(lines)) == [
        (False, None, 3, 0, 0.0), (True, "late", 1, 1, 1.0), (True, None, 1, 1, 1.0)]
