"""Each report with DuckDB SQL of its definition agrees with it."""

import os

import pytest

from refillwise.plans import reports
from refillwise.plans import sql as oracle_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = reports.ingest_order_extract_report(spark, data_dir)
    assert_same(df, data_dir, oracle_sql.statement("ingest_order_extract"))
