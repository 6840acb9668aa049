"""Therapy periods, persistence, current order lines and complaints on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from refillwise.operators import therapy, versions


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def test_periods_count_supplied_days_once(spark):
    nan = float("nan")
    lines = [(1, 7, "A10", day(0), 30.0), (1, 7, "A10", day(0), 30.0), (1, 8, "A10", day(10), 3.5),
             (1, 7, "A10", day(50), None), (1, 7, "A10", day(60), nan), (1, 7, "A10", day(241), 5.0),
             (1, 7, "A10", None, 5.0), (1, None, "A10", day(100), 5.0)]
    df = spark.createDataFrame(
        lines, "cust_no long, pharm_no long, product_atc string, transaction_dte date, mixed_dot double")
    rows = [tuple(r) for r in therapy.therapy_periods(df, reference_date="2023-12-31")
            .orderBy("period_no").collect()]
    assert rows == [(1, "A10", 1, day(0), day(60), 4, 30, 0.5, 1),
                    (1, "A10", 2, day(241), day(241), 1, 0, None, 0)]
    assert therapy.therapy_periods(df.limit(0)).count() == 0


def test_persistence_allows_for_running_therapies(spark):
    periods = spark.createDataFrame(
        [("A10", day(0), day(0), 1), ("A11", day(0), day(10), 0), ("A10", day(5), day(25), 1)],
        "product_atc string, start_date date, last_order_date date, stopped int")
    rows = therapy.therapy_persistence(periods).orderBy("duration_days").collect()
    assert [(r.atc_group, r.duration_days, r.at_risk, r.ended) for r in rows] == \
        [("A", 0, 3, 1), ("A", 20, 1, 1)]
    assert abs(rows[0].persistence - 2 / 3) < 1e-12 and rows[1].persistence == 0


def order_rows(spark):
    """Made-up lines: line 1 resent with a null, line 2 copied."""
    rows = spark.createDataFrame(
        [(1, 1, 1, 10.0, 5, "late"), (1, 1, 2, None, None, ""), (1, 2, 1, 4.0, 5, None),
         (1, 2, 1, 4.0, 5, None)],
        "ord_no long, ord_line_no int, t int, mixed_dot double, cust_no long, fault_descr_1 string")
    kinds = {"dte": "date"}
    empty = {f"{f}_{k}": F.lit(None).cast(kinds.get(f[6:], "string"))
             for k in range(1, versions.FAULT_SLOTS + 1) for f in versions.FAULT_FAMILIES
             if (f, k) != ("fault_descr", 1)}
    return rows.withColumn("extract_ts", F.timestamp_seconds("t")).withColumns(
        {**empty, "fault_cat_17": F.when(F.col("ord_line_no") == 2, "box")})


def test_current_lines_keep_nulls_of_the_latest_version(spark):
    once = versions.current_lines(order_rows(spark))
    wanted = ["ord_line_no", "t", "mixed_dot", "first_mixed_dot", "versions", "exported_rows"]
    assert sorted(tuple(r) for r in once.select(*wanted).collect()) == [
        (1, 2, None, 10.0, 2, 2), (2, 1, 4.0, 4.0, 1, 2)]
    again = versions.current_lines(once)
    assert again.columns == once.columns
    assert sorted(tuple(r) for r in again.select("ord_line_no", "t", "versions").collect()) == [
        (1, 2, 1), (2, 1, 1)]


def test_complaints_come_from_current_lines_only(spark):
    rows = versions.complaint_log(order_rows(spark)).collect()
    assert sorted((r.ord_line_no, r.slot, r.cust_no, r.fault_cat, r.fault_descr) for r in rows) == [
        (1, 1, None, None, ""), (2, 17, 5, "box", None)]
