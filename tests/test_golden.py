"""Refill features of a small hand-made history match hand-worked values."""

import pytest

from refillwise.operators import trends
from refillwise.plans.frames import RefillFrames
from tests import golden


@pytest.fixture(scope="module")
def frames(spark):
    return RefillFrames(*golden.frames(spark))


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-6


def test_line_features(frames):
    rows = {r["ord_no"]: r for r in frames.lines.collect()}
    assert set(rows) == set(golden.EXPECTED_LINES)
    groups = {(r["cust_no"], r["pharm_no"]): r["refill_trend"]
              for r in frames.groups.collect()}
    for line, (gap, ratio, early, late, score, switch, trend) in golden.EXPECTED_LINES.items():
        r = rows[line]
        assert r["days_since_prev"] == gap, line
        assert approx(r["refill_ratio"], ratio), line
        assert (r["early_refill_flag"], r["late_refill_flag"]) == (early, late), line
        assert approx(r["adherence_score"], score), line
        assert approx(r["product_switch_affinity"], switch), line
        assert groups[(r["cust_no"], r["pharm_no"])] == trend, line


def test_customer_summaries(frames):
    report = {r["cust_no"]: r for r in frames.report.collect()}
    comp = {r["cust_no"]: r[1] for r in
            trends.composite_adherence(frames.groups, frames.report).collect()}
    counts = {r["cust_no"]: r for r in frames.counts.collect()}
    dom = {r["cust_no"]: r["dominant_refill_trend"]
           for r in trends.dominant_trend(frames.counts).collect()}
    inflated = {r["cust_no"]: r for r in
                trends.adherence_risk(trends.trend_counts(frames.groups, inflate=True)).collect()}
    itd_inflated = {1: 0.0, 2: 25.0, 3: 0.0}
    for c, (score, med, std, compo, isd, risk, itd, label) in golden.EXPECTED_CUSTOMERS.items():
        assert approx(report[c]["mean_adherence_score"], score)
        assert approx(report[c]["median_refill_ratio"], med)
        assert approx(report[c]["std_dev_refill_ratio"], std)
        assert approx(comp[c], compo)
        k = counts[c]
        assert (k["Improving"], k["Stable"], k["Declining"]) == isd
        assert approx(k["adherence_risk_score"], risk)
        assert approx(k["itd_ratio"], itd)
        assert dom[c] == label
        assert approx(inflated[c]["itd_ratio"], itd_inflated[c])


def test_dropped_lines_do_not_move_cutoff(frames):
    # Line 11 (unknown article, 2024-01-15) must not become the latest date.
    latest = frames.remaining.agg({"transaction_dte": "max"}).first()[0]
    assert str(latest) == "2023-12-31"


def test_history_positions_are_dense(frames):
    rows = frames.lines.select("cust_no", "history_pos").collect()
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r[1])
    for positions in by.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_dominant_trend_branches(spark):
    counts = spark.createDataFrame([(1, 2, 1, 2), (2, 2, 2, 0), (3, 1, 1, 1)],
                                   "cust_no long, Improving long, Stable long, Declining long")
    got = {r[0]: r[1] for r in trends.dominant_trend(counts)
           .select("cust_no", "dominant_refill_trend").collect()}
    assert got == {1: "Declining", 2: "Stable", 3: "Stable"}
