"""Shapley values against background rows, checked by trying every set of features."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from refillwise.models.background import background_shap
from refillwise.models.binned import Sample, boost
from refillwise.models.boosting import FittedTrees
from refillwise.models.trees import Ensemble

NAMES = ["a", "b", "c", "d", "unused"]


@pytest.fixture(scope="module")
def model(spark):
    # Made-up rows with an interaction, for this test only.
    rng = np.random.default_rng(4)
    x = rng.integers(0, 8, (200, 5)).astype(float)
    x[:, 4] = 1
    y = ((x[:, 0] > 3) ^ (x[:, 1] + x[:, 2] > 7)).astype(float)
    sample = Sample(x.astype(np.uint8), [np.arange(7) + 0.5] * 5, y, np.zeros(200))
    trees = boost(sample, 5, 0.5, 4, 1.0, 1.0)
    fitted = FittedTrees(spark, None, NAMES, ensemble=Ensemble(trees, np.ones(5), 5))
    frame = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                                  "cust_no long, " + ", ".join(f"{n} double" for n in NAMES))
    return fitted, x, frame


def brute_force(ensemble, row, background):
    n = len(row)

    def value(chosen):
        mixed = background.copy()
        mixed[:, list(chosen)] = row[list(chosen)]
        return ensemble.margins(mixed).mean()

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for s in combinations(others, size):
                phi[i] += factorial(size) * factorial(n - size - 1) / factorial(n) * (value({*s, i}) - value(s))
    return phi, value(())


def test_values_equal_brute_force(model):
    fitted, x, frame = model
    got = background_shap(fitted, frame.where("cust_no < 6"), frame.where("cust_no >= 150").repartition(3)).toPandas()
    for i in range(6):
        phi, base = brute_force(fitted.ensemble, x[i], x[150:])
        mine = got[got.cust_no == i].set_index("feature").loc[NAMES]
        assert np.allclose(mine.shap_value, phi, atol=1e-10) and np.allclose(mine.base_value, base)
        assert (mine.feature_value == x[i]).all()


def test_values_add_up_to_the_margin(model):
    fitted, x, frame = model
    got = background_shap(fitted, frame, frame).toPandas()
    sums = got.groupby("cust_no").agg(s=("shap_value", "sum"), b=("base_value", "first"), m=("margin", "first"))
    assert len(sums) == 200 and np.allclose(sums.s + sums.b, sums.m, rtol=1e-6)
    assert got.base_value.nunique() == 1 and (got[got.feature == "unused"].shap_value == 0).all()


def test_no_background_gives_no_rows(model):
    fitted, _, frame = model
    assert background_shap(fitted, frame, frame.limit(0)).count() == 0
