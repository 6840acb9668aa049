"""Splits written as CSV read back with every column and value unchanged."""

import datetime

from refillwise.sources.sinks import read_splits, write_splits


def test_csv_splits_read_back(spark, tmp_path):
    # Made-up customers with texts that CSV has to quote.
    rows = [(1, "train", [3, None], datetime.date(2024, 2, 29), 0.1 + 0.2, ' a,"b"\nc '),
            (2, "test", [], None, None, ""), (3, "validation", None, None, 1e-300, None)]
    df = spark.createDataFrame(rows, "cust_no long, split string, products array<long>, "
                                     "last date, score double, note string")
    write_splits(df, str(tmp_path / "splits"))
    assert {p.name for p in (tmp_path / "splits").glob("split=*")} == {
        "split=train", "split=test", "split=validation"}
    back = read_splits(spark, str(tmp_path / "splits"), df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(rows)
