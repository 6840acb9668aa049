"""Exact split sizes, hash ranks and metrics on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from refillwise.functions import metrics
from refillwise.functions.ranking import hash_rank
from refillwise.operators import scaling, splits


@pytest.mark.parametrize("n,sizes", [(10, (7, 2, 1)), (90, (62, 18, 10)),
                                     (150, (105, 30, 15)), (1500, (1050, 300, 150))])
def test_split_sizes(spark, n, sizes):
    ids = spark.range(1, n + 1).withColumnRenamed("id", "cust_no")
    got = {r[0]: r[1] for r in splits.split_by_customer(ids).groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == sizes
    assert splits.split_sizes(n) == sizes


def test_split_ignores_partitioning(spark):
    ids = spark.range(1, 2001).withColumnRenamed("id", "cust_no")
    a = {r[0]: r[1] for r in splits.split_by_customer(ids.repartition(1)).collect()}
    b = {r[0]: r[1] for r in splits.split_by_customer(ids.repartition(13)).collect()}
    assert a == b


def test_split_rows_sizes(spark):
    ids = spark.range(1, 101).withColumnRenamed("id", "cust_no")
    got = {r[0]: r[1] for r in splits.split_rows(ids).groupBy("split").count().collect()}
    assert got == {"train": 60, "test": 20, "validation": 20}


def test_hash_rank_is_a_permutation(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "cust_no")
    ranks = sorted(r[0] for r in hash_rank(ids, "cust_no", 42).select("_rank").collect())
    assert ranks == list(range(1, 5001))


def test_auc_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
                               "label int, score double")
    row = metrics.roc_auc(df).first()
    assert row["auc"] == pytest.approx(0.875)
    assert (row["positives"], row["negatives"]) == (2, 2)


def test_auc_matches_pairwise_count(spark):
    import random
    rnd = random.Random(3)
    data = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(400)]
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(data, "label int, score double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(want)


def test_auc_without_negatives_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc(df).first()["auc"] is None


def test_auc_without_any_score_is_null(spark):
    for rows in ([], [(1, None), (0, None)]):
        row = metrics.roc_auc(spark.createDataFrame(rows, "label int, score double")).first()
        assert row["auc"] is None and row["positives"] == row["negatives"] == 0


def test_auc_takes_infinite_scores(spark):
    df = spark.createDataFrame([(1, float("inf")), (0, 0.5), (0, float("-inf"))],
                               "label int, score double")
    assert metrics.roc_auc(df).first()["auc"] == 1.0


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (1, 1)],
                               "label int, prediction int")
    rows = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert rows["1"]["precision"] == pytest.approx(1.0)
    assert rows["1"]["recall"] == pytest.approx(2 / 3)
    assert rows["0"]["precision"] == pytest.approx(2 / 3)
    assert rows["accuracy"]["f1_score"] == pytest.approx(0.8)
    assert rows["accuracy"]["precision"] is None
    assert rows["weighted avg"]["support"] == 5
    assert rows["macro avg"]["recall"] == pytest.approx((1.0 + 2 / 3) / 2)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "cust_no long, x double, k double")
    out = {(r[0], r[1]): r[2] for r in scaling.standardized_long(df, ["x", "k"]).collect()}
    assert out[(1, "x")] == pytest.approx(-1.0)
    assert out[(2, "x")] == pytest.approx(1.0)
    assert out[(1, "k")] == 0.0


def test_pca_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0.2]])
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(X)],
                               "cust_no long, a double, b double, c double, d double")
    res = scaling.fit_pca(df, ["a", "b", "c", "d"])
    vals, vecs = np.linalg.eigh(np.cov(X.T))
    order = np.argsort(vals)[::-1]
    assert np.allclose(res.ratios, vals[order] / vals.sum(), atol=1e-8)
    for j, k in enumerate(order):
        v = vecs[:, k] * np.sign(vecs[np.argmax(np.abs(vecs[:, k])), k])
        assert np.allclose(res.components[:, j], v, atol=1e-6)


def test_mae(spark):
    df = spark.createDataFrame([(10.0, 7.0), (5.0, None), (None, 3.0)], "y double, p double")
    row = metrics.mean_absolute_error(df, "y", "p").first()
    assert row["mae"] == pytest.approx(4.0)
    assert row["rows"] == 2
