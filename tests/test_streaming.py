"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from refillwise.operators.refill import adherence_report
from refillwise.plans.frames import RefillFrames
from refillwise.streaming import adherence, jobs, upsert
from tests import golden


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_customer_activity_survives_restart(spark):
    lines, _, _ = golden.frames(spark)
    root = tempfile.mkdtemp(prefix="stream-activity-")
    landing = os.path.join(root, "landing")
    first, second = lines.where("ord_no <= 6"), lines.where("ord_no > 6")
    land(first, landing, "part1")
    out = os.path.join(root, "out")
    source = os.path.join(landing, "*")
    jobs.run_customer_activity(spark, source, lines.schema, out)
    land(second, landing, "part2")
    result = jobs.run_customer_activity(spark, source, lines.schema, out)
    want = lines.groupBy("cust_no").agg(F.count(F.lit(1)).alias("lines"),
                                        F.max("transaction_dte").alias("last_order_date"))
    got = {r["cust_no"]: (r["lines"], r["last_order_date"]) for r in result.collect()}
    assert got == {r[0]: (r[1], r[2]) for r in want.collect()}


def test_segment_days_count_each_customer_once(spark):
    schema = "product_segment string, transaction_dte date, cust_no long, mixed_dot double"
    day, later = dt.date(2023, 1, 5), dt.date(2024, 3, 1)
    first = spark.createDataFrame([("A", day, 1, 30.0), ("A", day, 2, None), ("A", None, 1, 5.0),
                                   (None, later, None, None)], schema)
    late = spark.createDataFrame([("A", day, 1, 10.0), ("A", day, None, 1.0), ("A", day, 3, 2.0)], schema)
    root = tempfile.mkdtemp(prefix="stream-segments-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    land(first, landing, "part1")
    jobs.run_segment_days(spark, os.path.join(landing, "*"), first.schema, out)
    land(late, landing, "part2")
    result = jobs.run_segment_days(spark, os.path.join(landing, "*"), first.schema, out)
    assert result.columns == ["product_segment", "transaction_dte", "lines", "customers", "mixed_dot"]
    assert {tuple(r) for r in result.collect()} == {("A", day, 5, 3, 43.0), (None, later, 1, 0, None)}


def test_adherence_report_takes_late_lines(spark):
    lines, articles, molecules = golden.frames(spark)
    root = tempfile.mkdtemp(prefix="stream-adherence-")
    landing = os.path.join(root, "landing")
    # Line 2 arrives late, after lines that follow it in history order.
    land(lines.where("ord_no <> 2"), landing, "part1")
    out = os.path.join(root, "out")
    source = os.path.join(landing, "*")
    jobs.run_refill_adherence(spark, source, lines.schema, articles, molecules, out)
    land(lines.where("ord_no = 2"), landing, "part2")
    got = jobs.run_refill_adherence(spark, source, lines.schema, articles, molecules, out)
    want = adherence_report(RefillFrames(lines, articles, molecules).lines)
    g = {r["cust_no"]: r.asDict() for r in got.collect()}
    w = {r["cust_no"]: r.asDict() for r in want.collect()}
    assert set(g) == set(w)
    for c in w:
        for k, v in w[c].items():
            if isinstance(v, float):
                assert abs(g[c][k] - v) < 1e-9, (c, k)
            else:
                assert g[c][k] == v, (c, k)


def test_export_ingest_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = os.path.join(root, "landing")
    schema = "file_name string, line_no long, text string"
    # Made-up export text lines.
    a = spark.createDataFrame([("f1.csv", 1, "h"), ("f1.csv", 2, "1,2024-01-01,3")], schema)
    b = spark.createDataFrame([("f2.csv", 1, "h"), ("f2.csv", 2, "2,2024-01-02,4")], schema)
    land(a, landing, "a")
    out = os.path.join(root, "out")
    jobs.run_export_ingest(spark, os.path.join(landing, "*"), a.schema, out)
    land(b, landing, "b")
    got = jobs.run_export_ingest(spark, os.path.join(landing, "*"), a.schema, out)
    rows = sorted((r["file_name"], r["cust_no"]) for r in got.collect())
    assert rows == [("f1.csv", 1), ("f2.csv", 2)]


def test_upsert_replaces_rows_with_null_keys_and_takes_replays(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")

    def batch(*rows):
        return spark.createDataFrame(rows, "k long, total int")

    upsert.upsert_batch(batch((None, 1), (5, 1), (6, 1)), path, 0)
    # The second batch stops after its first row and is then sent again.
    upsert.upsert_batch(batch((5, 2)), path, 1)
    upsert.upsert_batch(batch((None, None), (5, 2)), path, 1)
    rows = [tuple(r) for r in upsert.read_upserted(spark, path, ["k"]).collect()]
    assert sorted(rows, key=str) == [(5, 2), (6, 1), (None, None)]


def test_moved_medians_reach_customers_without_new_lines(spark):
    lines, articles, molecules = golden.frames(spark)
    out = tempfile.mkdtemp(prefix="adherence-")
    process = adherence.adherence_updater(articles, molecules, out)
    known = RefillFrames(lines, articles, molecules).lines.where("pharm_no is not null")
    buyer = known.where("refill_ratio is not null").first()
    first = lines.where(F.col("cust_no") == buyer["cust_no"])
    # Made-up copies of the lines for another customer, with other therapy days.
    other = first.withColumns({"cust_no": F.lit(-1).cast("long"), "mixed_dot": F.col("mixed_dot") * 3})
    process(first, 0)
    # The second batch is taken twice, as after a stop before it was recorded.
    for batch_id in (1, 1):
        process(other, batch_id)
    gaps = spark.read.parquet(f"{out}/gaps")
    assert [r[0] for r in gaps.where("batch_id = 1").select("cust_no").distinct().collect()] == [-1]
    want = adherence_report(RefillFrames(first.unionAll(other), articles, molecules).lines)
    before = adherence_report(RefillFrames(first, articles, molecules).lines)
    got = {r["cust_no"]: r for r in adherence.current_report(spark, out).collect()}
    assert got == {r["cust_no"]: r for r in want.collect()}
    assert got[buyer["cust_no"]] != before.first()


def test_batches_without_classified_lines_change_nothing(spark):
    lines, articles, molecules = golden.frames(spark)
    out = tempfile.mkdtemp(prefix="adherence-")
    process = adherence.adherence_updater(articles, molecules, out)
    process(lines.limit(0), 0)
    assert adherence.current_report(spark, out).count() == 0
    process(lines, 1)
    process(lines.limit(0), 2)
    want = adherence_report(RefillFrames(lines, articles, molecules).lines)
    assert adherence.current_report(spark, out).count() == want.count()
