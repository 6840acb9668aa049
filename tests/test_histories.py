"""Histories of large customers, and what is shuffled for the enriched lines and the models."""

import re

import numpy as np
import pytest

from refillwise.models.trees import Tree, brute_force_shap, tree_shap
from refillwise.operators.history import with_history
from refillwise.plans.frames import RefillFrames

ORDER = ["transaction_dte", "ord_no"]


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up purchases: several lines on one day, lines without a date, two customers.
    rows = [(c, n, None if n % 11 == 0 else f"2024-01-{1 + n * 7 % 9:02d}", n % 4 or None, "AB"[n % 2], float(n))
            for c in (1, 2) for n in range(12 * c)]
    return spark.createDataFrame(rows, "cust_no long, ord_no long, day string, pharm_no long, product_atc string, "
                                       "mixed_dot double").selectExpr("*", "cast(day AS date) AS transaction_dte")


def test_history_does_not_depend_on_how_it_is_cut(lines):
    found = [sorted(map(str, with_history(lines, order=ORDER, largest=n).collect())) for n in (100, 15, 0)]
    assert found[0] == found[1] == found[2]


def test_history_positions_count_up_per_customer(lines):
    positions = {(r.cust_no, r.history_pos) for r in with_history(lines, order=ORDER).collect()}
    assert positions == {(c, p + 1) for c in (1, 2) for p in range(12 * c)}


def test_shap_of_a_feature_split_twice():
    # x0 <= 0, then x0 <= -1 on the left and x1 <= 0 on the right.
    tree = Tree(np.array([0, 0, 1, -1, -1, -1, -1]), np.array([0., -1, 0, 0, 0, 0, 0]),
                np.array([1, 3, 5, -1, -1, -1, -1]), np.array([2, 4, 6, -1, -1, -1, -1]),
                np.array([0., 0, 0, 1, 2, 5, 9]), np.array([10., 4, 6, 1, 3, 2, 4]), np.zeros(7))
    rows = np.array([[-2., 1], [-.5, -1], [0, 0], [3, 0], [3, 2]])
    assert np.allclose(tree_shap(tree, rows, 2), [brute_force_shap(tree, x, 2) for x in rows])
