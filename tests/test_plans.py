"""Physical plan shape: one history computation, no Python in the line
features, no single-partition window over lines, pruned scans."""

import os

import pytest

from refillwise.plans import reports
from refillwise.plans.frames import RefillFrames


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_refill_report_computes_history_once(spark, data_dir):
    plan = plan_text(reports.refill_adherence_report(spark, data_dir))
    # One window over (customer, day) for the lines, one over customer-days.
    assert plan.count("Window [") == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_line_windows_are_partitioned_by_customer_and_day(spark, data_dir):
    fr = RefillFrames.load(spark, data_dir)
    plan = plan_text(fr.lines)
    assert "hashpartitioning(cust_no" in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(reports.product_dot_stats_report(spark, data_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "order_lines" in line
            or ("FileScan parquet" in line and "mixed_dot" in line)]
    assert scan
    assert all("fault_descr_1" not in line for line in scan)


def test_dimensions_are_broadcast(spark, data_dir):
    plan = plan_text(reports.classified_lines_report(spark, data_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
