"""Export parsing of ragged and dirty lines, and the order-line filters."""

import datetime as dt

from refillwise.operators import filters
from refillwise.sources.extract import parse_export_lines

HEADER = ("cust_no,transaction_dte,pharm_no,official_pharmacode,product_atc_who,"
          "product_atc_ephmra,mixed_dot,product_dot_unit_pcg,days_since_last_order,"
          "product_segment,product_type,adr_typ,product_company,main_supplier,"
          "product_basename")


def test_dirty_export_lines(spark):
    # Made-up export lines: a clean one, an extra field, two missing fields,
    # a bad date, text in a number, blanks around a key, quoted commas.
    lines = [
        (1, HEADER),
        (2, '5,2024-01-31,7,100,W,A10,30.0,1.5,12,140:Diabetes,Rx,PRIV,"Foo, Inc.",Bar AG,Base'),
        (3, '5,2024-01-31,7,100,W,A10,30.0,1.5,12,140:Diabetes,Rx,PRIV,Foo,Bar,Base,EXTRA'),
        (4, '5,2024-01-31,7,100,W,A10,30.0,1.5,12,140:Diabetes,Rx,PRIV,Foo'),
        (5, '5,2024-02-30,7,100,W,A10,k.A.,,12,140:Diabetes,Rx,PRIV,Foo,Bar,Base'),
        (6, ' 5 ,31.12.2023,7,100,W,A10,30,1,x,140:Diabetes,Rx,PRIV,"say ""hi""",Bar, Base '),
    ]
    df = spark.createDataFrame([("f.csv", n, t) for n, t in lines],
                               "file_name string, line_no long, text string")
    rows = {r["line_no"]: r for r in parse_export_lines(df).collect()}
    assert set(rows) == {2, 3, 4, 5, 6}
    assert rows[2]["product_company"] == "Foo, Inc."
    assert rows[2]["transaction_dte"] == dt.date(2024, 1, 31)
    assert rows[3]["product_basename"] == "Base"
    assert rows[4]["main_supplier"] is None and rows[4]["product_basename"] is None
    assert rows[4]["product_company"] == "Foo"
    assert rows[5]["transaction_dte"] is None
    assert rows[5]["mixed_dot"] is None and rows[5]["product_dot_unit_pcg"] is None
    assert rows[6]["cust_no"] is None and rows[6]["transaction_dte"] is None
    assert rows[6]["days_since_last_order"] is None
    assert rows[6]["product_company"] == 'say "hi"'
    assert rows[6]["product_basename"] == " Base "
    assert rows[6]["mixed_dot"] == 30.0


def test_activity_label_thresholds(spark):
    df = spark.createDataFrame([(180,), (181,), (365,), (366,), (None,)], "days_since_last_order long")
    got = [(r[1], r[2]) for r in filters.activity_labels(df).collect()]
    assert got == [(1, 0), (0, 0), (0, 0), (0, 1), (0, 0)]


def test_segment_all_keeps_everything(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "product_segment string")
    for seg in (None, "", "ALL", "all"):
        assert filters.filter_segment(df, seg).count() == 3
    assert filters.filter_segment(df, "a").count() == 1


def test_excluded_type_only_counts_inside_the_frame(spark):
    df = spark.createDataFrame(
        [(1, "OTC"), (1, "Rx"), (2, "Rx"), (None, "OTC")], "cust_no long, product_type string")
    kept = sorted((r[0] is None, r[0]) for r in
                  filters.exclude_product_type_customers(df, "OTC").select("cust_no").collect())
    assert kept == [(False, 2), (True, None)]


def test_cohort_filter(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 1, 1), "PRIV"), (dt.date(2021, 12, 31), "PRIV"),
         (dt.date(2023, 1, 1), "priv"), (None, "PRIV"), (dt.date(2023, 1, 1), None)],
        "transaction_dte date, adr_typ string")
    assert filters.filter_cohort(df, "2022-01-01", "PRIV").count() == 1
    assert filters.filter_cohort(df, None, None).count() == 5
