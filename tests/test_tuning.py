"""Tuning on a tiny grid: shared tree-count prefixes score like separate fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from refillwise.functions import metrics
from refillwise.models import binned
from refillwise.models.boosting import FittedTrees
from refillwise.plans.modeling import best_round

GRID = {"n_trees": [2, 4], "learning_rate": [0.1], "max_depth": [2],
        "subsample": [1.0], "colsample": [1.0]}


@pytest.fixture(scope="module")
def data(spark):
    # Made-up rows with a planted signal, for the tuning tests only.
    rng = np.random.default_rng(7)
    X = rng.normal(size=(240, 3))
    y = ((X[:, 0] - 0.5 * X[:, 1] + 0.3 * rng.normal(size=240)) > 0).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), *map(float, X[i])) for i in range(240)],
                               "cust_no long, active_flag int, a double, b double, c double")
    return df.where("cust_no < 160"), df.where("cust_no >= 160"), ["a", "b", "c"]


def test_a_split_takes_the_largest_gain(data):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (120, 3)).astype(float)
    y = (x[:, 1] + rng.normal(size=120) > 4).astype(float)
    sample = binned.Sample(x.astype(np.uint8), [np.arange(8) + 0.5] * 3, y, np.zeros(120))
    tree, leaf = binned.grow_tree(sample, 0.5 - y, np.full(120, 0.25), np.ones(120), np.arange(3), 1, 0.3)

    def score(part):
        return (0.5 - y[part]).sum() ** 2 / (0.25 * part.sum() + 1)
    gains = {(f, t): score(x[:, f] <= t) + score(x[:, f] > t) - score(np.ones(120, dtype=bool))
             for f in range(3) for t in np.arange(8) + 0.5
             if min((x[:, f] <= t).sum(), (x[:, f] > t).sum()) >= 4}
    best = max(gains, key=gains.get)
    assert (tree.feature[0], tree.threshold[0]) == best and tree.gain[0] == pytest.approx(gains[best])
    assert (leaf == np.where(x[:, best[0]] <= best[1], 1, 2)).all()
    left = x[:, best[0]] <= best[1]
    assert tree.value[1] == pytest.approx(-0.3 * (0.5 - y[left]).sum() / (0.25 * left.sum() + 1))


def test_grown_trees_predict_what_they_learned(spark, data):
    train, val, feats = data
    sample = binned.Sample.draw(train.withColumn("fold", F.lit(0)), feats, "active_flag")
    settings = {"n_trees": 60, "learning_rate": 0.2, "max_depth": 4, "subsample": 0.8, "colsample": 0.7}
    ensemble, = binned.fit_each(spark, sample, [(settings, None)])
    scored = FittedTrees(spark, None, feats, ensemble=ensemble).margins_frame(val, ["cust_no", "active_flag"])
    assert metrics.roc_auc(scored, "active_flag", "margin").first()["auc"] > 0.9


def test_samples_do_not_depend_on_row_order(spark, data):
    rows = data[0].withColumn("fold", F.lit(0))
    one, two = (binned.Sample.draw(r, data[2], "active_flag", max_rows=50)
                for r in (rows, rows.orderBy("a").repartition(5)))
    assert len(one.label) == 50 and (one.bins == two.bins).all() and (one.label == two.label).all()


def test_early_stopping_round():
    values = {r: v for r, v in enumerate([0.5, 0.6, 0.7, 0.65] + [0.6] * 20, start=1)}
    assert best_round(values, patience=10) == 3
    assert best_round({1: 3.0, 2: 2.0, 3: 4.0}, patience=10, higher=False) == 2


def test_a_sample_is_drawn_from_few_rows(spark):
    rows = spark.range(100_000).withColumn("place", F.xxhash64("id"))
    few = binned.lowest(rows, F.col("place"), 5000)
    assert 5000 <= few.count() < 8000
    first = rows.orderBy("place").limit(5000)
    assert few.orderBy("place").limit(5000).exceptAll(first).count() == 0
    assert binned.lowest(rows, F.col("place"), 100_000).count() == 100_000
