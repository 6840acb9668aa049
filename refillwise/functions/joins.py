"""Size-checked broadcast joins.

A side is broadcast only after its row count is checked against a bound; a
larger side falls back to an ordinary shuffle join, which adaptive execution
can still turn into a broadcast or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows broadcast to every executor. Dimension tables and
# per-product statistics stay far below it; anything per customer does not.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stops early on a large
    input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame,
                       max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       persist: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small.

    With ``persist`` (for a derived side such as an aggregate) the side is
    cached first, so the count and the join use the same rows without
    computing them twice; a stored table is simply counted.
    """
    if persist:
        df = df.persist()
    if bounded_rows(df, max_rows):
        return F.broadcast(df)
    return df
