"""Models on principal components, fitted on small customer tables made up for the tests."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from refillwise.models.boosting import FittedTrees
from refillwise.models.trees import Ensemble, Tree
from refillwise.plans import modeling

FEATURES = ["orders", "gap", "constant"]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        orders, gap = rng.normal(size=2)
        split = "train" if i < 160 else "validation" if i < 200 else "test"
        rows.append((i, split, int(orders - gap + rng.normal(scale=0.3) > 0), float(orders), float(gap), 1.0))
    table = spark.createDataFrame(rows, "cust_no long, split string, active_flag int, orders double, "
                                        "gap double, constant double")
    return SimpleNamespace(spark=spark, out_dir=str(tmp_path_factory.mktemp("study")), label="active_flag",
                           table=table, features=FEATURES,
                           rows=lambda *names: table.where(F.col("split").isin(*names)))


def test_chosen_model_scores_and_explains_test_customers(study):
    settings = {"n_trees": 20, "learning_rate": 0.2, "max_depth": 3, "subsample": 1.0, "colsample": 1.0}
    out = modeling.component_model_selection(study, 2, [settings, settings | {"n_trees": 1}],
                                             {k: [v] for k, v in settings.items()})
    rows = out.collect()
    assert sorted(r["cust_no"] for r in rows) == list(range(200, 240))
    right = sum((r["probability_reorder"] > 0.5) == r["active_flag"] for r in rows)
    assert right >= 34
    assert all(r["flag_reorder"] == (r["probability_reorder"] >= 0.7) for r in rows)
    assert {r["component"] for r in rows} <= {"PC1", "PC2"}
    sure = [r for r in rows if abs(r["probability_reorder"] - 0.5) > 0.4]
    assert sure and all((r["contribution"] > 0) == (r["probability_reorder"] > 0.5) for r in sure)


def test_components_are_fitted_on_train_customers_and_saved_by_split(spark, study):
    table, names = modeling.component_table(study, 2)
    assert names == ["PC1", "PC2"] and table.count() == 240
    train = table.where("split = 'train'").agg(F.avg("PC1"), F.avg("PC2"), F.corr("PC1", "PC2")).first()
    assert np.allclose(list(train), 0, atol=1e-9)


def test_validation_rounds_are_scored_once(spark, study, monkeypatch):
    seen, margins_frame = spark.sparkContext.accumulator(0), FittedTrees.margins_frame

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    def counting(self, df, keys, cumulative=False):
        out = margins_frame(self, df, keys, cumulative)
        return out.mapInPandas(counted, out.schema) if cumulative else out

    monkeypatch.setattr(FittedTrees, "margins_frame", counting)
    monkeypatch.setattr(modeling.boosting, "CLASSIFIER_DEFAULTS", {"maxIter": 3, "maxDepth": 2})
    scored, rounds = modeling.train_on_components(study, 2)
    assert seen.value == 40 * 3 and 1 <= rounds <= 3
    assert scored.where("split = 'validation'").count() == 40


def test_first_trees_equal_the_running_total(spark):
    leaf = dict(feature=np.array([0, -1, -1]), threshold=np.array([0.5, 0, 0]), left=np.array([1, -1, -1]),
                right=np.array([2, -1, -1]), cover=np.array([2.0, 1, 1]), gain=np.zeros(3))
    trees = [Tree(**leaf, value=np.array([0, -1.0 * i, 2.0 * i])) for i in (1, 2, 3)]
    fitted = FittedTrees(spark, None, ["x"], ensemble=Ensemble(trees, np.ones(3), 1))
    rows = spark.createDataFrame([(1, 0.0), (2, 1.0)], "cust_no long, x double")
    every = {(r["cust_no"], r["round"]): r["margin"]
             for r in fitted.margins_frame(rows, ["cust_no"], cumulative=True).collect()}
    for n in (1, 2, 3):
        got = {r["cust_no"]: r["margin"] for r in fitted.first_trees(n).margins_frame(rows, ["cust_no"]).collect()}
        assert got == {1: every[1, n], 2: every[2, n]}
    assert every[2, 3] == 12.0
