"""Streaming jobs: customer activity, segment day totals, adherence and export ingest.

Sources are file folders (or globs) that new files land in; each job keeps
its progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or repeating input. ``run`` drives a query until all
available input is processed (``availableNow``); on a cluster the same
queries can run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refillwise.sources.extract import parse_export_lines
from refillwise.streaming.adherence import adherence_updater, current_report
from refillwise.streaming.upsert import read_upserted, upsert_writer

SEGMENT_DAY = ["product_segment", "transaction_dte"]


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path``, read with a declared schema.

    Files are taken oldest first, so exports named or written in extract
    order are processed in that order.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def customer_activity_updates(lines: DataFrame) -> DataFrame:
    """Per customer: line count, last order date and last export time.

    No watermark drops rows: a line that arrives months late still updates
    its customer. State holds one row per customer.
    """
    return lines.where(F.col("cust_no").isNotNull()).groupBy("cust_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("transaction_dte").alias("last_order_date"),
        F.max("extract_ts").alias("last_extract_ts"))


def segment_day_updates(lines: DataFrame) -> DataFrame:
    """Lines and therapy days per product segment, order day and customer.

    Lines without a date belong to no day. A late line updates its own day,
    however old. State holds one row per customer and day, so that customers
    are counted exactly when the totals are read.
    """
    return lines.where(F.col("transaction_dte").isNotNull()).groupBy(*SEGMENT_DAY, "cust_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("mixed_dot").cast("double").alias("mixed_dot"))


def segment_day_totals(customer_days: DataFrame) -> DataFrame:
    """Lines, distinct known customers and therapy days per segment and day."""
    return customer_days.groupBy(*SEGMENT_DAY).agg(
        F.sum("lines").alias("lines"), F.count("cust_no").alias("customers"),
        F.sum("mixed_dot").alias("mixed_dot"))


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_upsert(updates: DataFrame, table_path: str, checkpoint: str,
               available_now: bool = True) -> None:
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(upsert_writer(table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    run(writer.start())


def run_customer_activity(spark: SparkSession, source: str, schema: T.StructType,
                          out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order lines into the upserted customer activity table."""
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    table = f"{out_dir}/customer_activity"
    run_upsert(customer_activity_updates(lines), table, f"{out_dir}/_checkpoint_activity")
    return read_upserted(spark, table, ["cust_no"])


def run_segment_days(spark: SparkSession, source: str, schema: T.StructType,
                     out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    table = f"{out_dir}/segment_customer_days"
    run_upsert(segment_day_updates(lines), table, f"{out_dir}/_checkpoint_segment_customer_days")
    return segment_day_totals(read_upserted(spark, table, [*SEGMENT_DAY, "cust_no"]))


def run_export_ingest(spark: SparkSession, source: str, schema: T.StructType,
                      out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse export text lines as they arrive; an exactly-once file sink."""
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    table = f"{out_dir}/order_lines_typed"
    query = (parse_export_lines(lines).writeStream.format("parquet")
             .option("path", table)
             .option("checkpointLocation", f"{out_dir}/_checkpoint_ingest")
             .outputMode("append").trigger(availableNow=True).start())
    run(query)
    return spark.read.parquet(table)


def run_refill_adherence(spark: SparkSession, source: str, schema: T.StructType,
                         articles: DataFrame, molecules: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order lines into the tables behind the adherence report."""
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    query = (lines.writeStream
             .foreachBatch(adherence_updater(articles, molecules, out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint_adherence")
             .trigger(availableNow=True).start())
    run(query)
    return current_report(spark, out_dir)
