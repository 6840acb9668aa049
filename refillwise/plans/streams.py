"""Streaming reports over a data folder's tables, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refillwise.session import work_dir
from refillwise.sources.tables import ORDER_LINES, EXTRACT_LINES, table_path
from refillwise.streaming import jobs


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming one table's file(s); a stream source must be a folder
    or a pattern, and this pattern matches exactly that table."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_customer_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, ORDER_LINES)).schema
    return jobs.run_customer_activity(spark, table_glob(data_dir, ORDER_LINES), schema,
                                      work_dir(spark, "stream-activity"))


def stream_segment_daily_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, ORDER_LINES)).schema
    return jobs.run_segment_days(spark, table_glob(data_dir, ORDER_LINES), schema,
                                 work_dir(spark, "stream-segments"))


def stream_ingest_order_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, EXTRACT_LINES)).schema
    return jobs.run_export_ingest(spark, table_glob(data_dir, EXTRACT_LINES), schema,
                                  work_dir(spark, "stream-ingest"))


def stream_refill_adherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from refillwise.sources.tables import read_articles, read_molecules
    schema = spark.read.parquet(table_path(data_dir, ORDER_LINES)).schema
    return jobs.run_refill_adherence(spark, table_glob(data_dir, ORDER_LINES), schema,
                                     read_articles(spark, data_dir),
                                     read_molecules(spark, data_dir),
                                     work_dir(spark, "stream-adherence"))
