"""TreeSHAP against brute force and additivity; ensemble arrays against MLlib."""

import numpy as np
import pytest

from refillwise.models import boosting
from refillwise.models.boosting import FittedTrees
from refillwise.models.trees import brute_force_shap, ensemble_shap, tree_shap


@pytest.fixture(scope="module")
def fitted(spark):
    # Made-up rows with a planted interaction, for the model tests only.
    rng = np.random.default_rng(0)
    X = rng.normal(size=(300, 4))
    y = ((X[:, 0] + 0.5 * X[:, 1] * (X[:, 2] > 0)) > 0.2).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), *map(float, X[i])) for i in range(300)],
                               "cust_no long, active_flag int, a double, b double, c double, d double")
    feats = ["a", "b", "c", "d"]
    model = boosting.classifier(maxIter=6, maxDepth=3).fit(boosting.assemble(df, feats))
    return df, X, FittedTrees(spark, model, feats)


def test_margin_matches_mllib_probability(fitted):
    df, X, ft = fitted
    scored = boosting.probability_of_one(ft.model.transform(boosting.assemble(df, ft.features)))
    probs = np.array([r[0] for r in scored.orderBy("cust_no").select("probability_reorder").collect()])
    margin = ft.ensemble.margins(X)
    assert np.allclose(1 / (1 + np.exp(-margin)), probs, atol=1e-9)


def test_shap_is_additive(fitted):
    _, X, ft = fitted
    phi = ensemble_shap(ft.ensemble, X)
    assert np.allclose(phi.sum(axis=1) + ft.ensemble.expected_value(),
                       ft.ensemble.margins(X), atol=1e-9)


def test_shap_equals_brute_force_on_one_tree(fitted):
    _, X, ft = fitted
    tree = ft.ensemble.trees[1]
    fast = tree_shap(tree, X[:25], 4)
    slow = np.array([brute_force_shap(tree, X[i], 4) for i in range(25)])
    assert np.allclose(fast, slow, atol=1e-12)


def test_unused_feature_has_zero_shap(fitted):
    _, X, ft = fitted
    used = {int(f) for t in ft.ensemble.trees for f in t.feature if f >= 0}
    phi = ensemble_shap(ft.ensemble, X)
    for j in set(range(4)) - used:
        assert np.all(phi[:, j] == 0)


def test_shap_frame_rows(fitted):
    df, _, ft = fitted
    out = ft.shap_frame(df.repartition(3), "cust_no").toPandas()
    assert len(out) == 300 * 4
    sums = out.groupby("cust_no").agg(s=("shap_value", "sum"), b=("base_value", "first"),
                                      m=("margin", "first"))
    assert np.allclose(sums.s + sums.b, sums.m, rtol=1e-6)


def test_cumulative_margins_end_at_full_margin(fitted):
    _, X, ft = fitted
    cum = ft.ensemble.margins(X, cumulative=True)
    assert np.allclose(cum[:, -1], ft.ensemble.margins(X))


def test_l1_penalty_is_rejected():
    with pytest.raises(ValueError):
        boosting.classifier(reg_alpha=0.1)
