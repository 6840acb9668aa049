"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["order_lines", "articles", "molecules", "order_extract_lines"]


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    recs = [r.asDict(recursive=True) for r in df.collect()]
    for r in recs:
        for k, v in list(r.items()):
            if isinstance(v, list):
                r[k] = [tuple(x.values()) if isinstance(x, dict) else x for x in v]
    return cols, rows_of(recs, cols)


def duck_rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    recs = pdf.to_dict("records")
    return rows_of(recs, cols)


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    cols, srows = spark_rows(spark_df)
    pdf = duck_frame(data_dir, sql)
    assert list(pdf.columns) == cols, (list(pdf.columns), cols)
    drows = duck_rows(pdf, cols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    bad = [(s, d) for s, d in zip(srows, drows)
           if not all(close(x, y) for x, y in zip(s, d))]
    assert not bad, bad[:3]
    return len(srows)
