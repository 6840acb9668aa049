"""Reports on a few rows whose results were worked out by hand."""

import datetime as dt
import math

import pytest

from refillwise.operators import customers, filters, splits, trends
from refillwise.plans.modeling import best_round, round_metrics
from refillwise.sources.sinks import write_predictions


@pytest.fixture(scope="module")
def groups(spark):
    """Customer 1: 3 improving, 2 stable, 4 declining lines; 2: no trend known; 3: a tie."""
    return spark.createDataFrame(
        [(1, 1, 3), (1, 0, 2), (1, -1, 1), (1, -1, 3), (2, None, 5), (3, 1, 2), (3, -1, 2)],
        "cust_no long, refill_trend int, _lines long")


def test_trend_summary_lists_lines_per_trend(groups):
    got = {r["cust_no"]: [tuple(p) for p in r["refill_trend_summary"]]
           for r in trends.trend_summary(groups).collect()}
    assert got == {1: [(-1, 4), (0, 2), (1, 3)], 2: [(None, 5)], 3: [(-1, 2), (1, 2)]}


def test_trend_flag_counts_give_all_lines_to_the_dominant_trend(groups):
    counts = trends.trend_counts(groups).where("cust_no != 2")
    got = {r[0]: tuple(r)[1:] for r in trends.trend_flag_counts(counts).collect()}
    assert got[1][:3] == (0, 9, 0) and math.isclose(got[1][3], (4 + 1 - 1.5) / 9)
    assert got[3] == (0, 4, 0, 0.25)


def test_sequences_join_sorted_days(spark):
    day = [dt.date(2023, 12, 31), dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
    rows = [(1, 4, day[2], "D", 30.0), (1, 2, day[1], "B", None), (1, 3, day[1], "C", 10.0),
            (1, 1, day[0], "A", 5.0), (2, 1, day[2], None, 1.0)]
    lines = spark.createDataFrame(
        [(*r, r[1] - 1, 0.5, 7) for r in rows],
        "cust_no long, history_pos int, transaction_dte date, product_atc string, mixed_dot double, "
        "days_since_prev int, adherence_score double, pharm_no long")
    got = {r["cust_no"]: r for r in customers.customer_sequences(lines.repartition(5)).collect()}
    assert got[1]["classes"] == ["A", "B", "C", "D"] and got[1]["dates"] == [day[0], day[1], day[1], day[2]]
    assert got[1]["mixed_dot"] == [5.0, None, 10.0, 30.0] and got[1]["gaps"] == [0, 1, 2, 3]
    assert got[2]["classes"] == [None]


def test_splits_count_customers_lines_and_classes(spark):
    table = spark.createDataFrame([(1, "train", 1), (2, "train", 0), (3, "test", 1), (4, "train", 1)],
                                  "cust_no long, split string, active_flag int")
    lines = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "cust_no long")
    got = {tuple(r) for r in splits.split_summary(table.select("cust_no", "split"), lines).collect()}
    assert got == {("train", 3, 3), ("test", 1, 0)}
    got = {tuple(r) for r in splits.class_distribution(table).collect()}
    assert got == {("train", 1, 2), ("train", 0, 1), ("test", 1, 1)}


def test_pruning_counts_columns_before_it_drops_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, `b.c` int, d int, e int")
    assert filters.prune_columns(df, 3, ["a", "e", "missing"]).columns == ["b.c", "d"]


def test_null_numbers_become_zero_but_keys_stay(spark):
    df = spark.createDataFrame([(None, None, None, None)], "cust_no long, gap double, name string, day date")
    assert tuple(customers.fill_numeric_nulls(df).first()) == (None, 0.0, None, None)
    assert tuple(customers.fill_numeric_nulls(df, {"gap"}).first()) == (None, None, None, None)


def test_round_metrics_per_round_and_early_stopping(spark):
    rows = [(1, 1, 0.0), (1, 0, 0.0), (2, 1, math.log(3)), (2, 0, -math.log(3))]
    margins = spark.createDataFrame(rows, "round int, active_flag int, margin double")
    got = {r["round"]: r for r in round_metrics(margins, "active_flag", ["round"]).collect()}
    assert math.isclose(got[1]["logloss"], math.log(2)) and got[1]["error"] == 0.5 and got[1]["auc"] == 0.5
    assert math.isclose(got[2]["logloss"], -math.log(0.75)) and got[2]["error"] == 0 and got[2]["auc"] == 1
    assert best_round({1: 0.5, 2: 0.7, 3: 0.6, 4: 0.6, 5: 0.9}, patience=2) == 2
    assert best_round({1: 3.0, 2: 1.0, 3: 2.0}, higher=False) == 2


def test_predictions_are_written_without_vectors(spark, tmp_path):
    from pyspark.ml.linalg import Vectors
    rows = spark.createDataFrame([(7, Vectors.dense(1.0, 2.0), 0.25)], ["cust_no", "features", "score"])
    write_predictions(rows, f"{tmp_path}/out")
    assert spark.read.option("header", True).csv(f"{tmp_path}/out").first().asDict() == {
        "cust_no": "7", "score": "0.25"}
