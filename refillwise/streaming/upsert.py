"""Key-based upserts of streaming aggregates into a Parquet table.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full
current value of every key that changed. Each batch is appended under its own
batch id and readers take the latest row of every key, so a trigger costs the
size of its batch and nothing that is stored is ever rewritten.

A job can stop at any point: rows of earlier batches stay, and a replayed
batch appends the same values for the same keys, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def upsert_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.withColumn(BATCH, F.lit(batch_id)).write.mode("append").partitionBy(BATCH).parquet(path)


def upsert_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, path, batch_id)
    return write


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row of every key; null keys are keys like others."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return latest.select(*keys, *(F.col("latest").getField(c).alias(c) for c in values))
