"""The refill adherence report, kept current while order lines stream in.

A late line changes the gaps of its own customer, and may move the median therapy
days of its product, which the ratios of many other customers are measured by.
The job therefore stores what it derives apart from the medians:

* ``lines``: classified lines in the few columns that histories need, in
  ``PARTS`` folders by customer;
* ``dots``: how many lines of a product supply how many days. Such counts add up
  over batches and give exact medians;
* ``gaps``: how often each gap followed each product, per customer. Only customers
  with lines in a batch get new rows, from their own histories; the rows of their
  latest batch count.

``current_report`` puts gaps and medians together. A moved median thus costs no
trigger anything, and a trigger reads only the folders of its own customers.
Every batch overwrites what an interrupted attempt at it has left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.operators.columns import HISTORY_ORDER
from refillwise.operators.enrich import classify_lines
from refillwise.operators.history import with_history
from refillwise.operators.refill import (PRODUCT_KEYS, adherence_columns, customer_adherence,
                                         is_remaining)

PARTS = 32
DOTS = "pharm_no long, product_atc string, mixed_dot double, lines long, batch_id long"
GAPS = ("cust_no long, prev struct<pharm_no: long, product_atc: string>, days_since_prev int, "
        "lines long, batch_id long")


def write_batch(rows: DataFrame, path: str, batch_id: int, *folders: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "batch_id").parquet(path))


def product_dots(lines: DataFrame) -> DataFrame:
    """Remaining lines per product and number of therapy days."""
    return lines.where(is_remaining() & F.col("mixed_dot").isNotNull()).groupBy(
        *PRODUCT_KEYS, "mixed_dot").agg(F.count("*").alias("lines"))


def refill_gaps(histories: DataFrame) -> DataFrame:
    """Remaining lines per customer, previous remaining product and days since the last line.

    However many lines a customer has, products and days bound its rows.
    """
    product = F.when(is_remaining(), F.struct(*PRODUCT_KEYS))
    return (with_history(histories, carry={"remaining": product}).where(is_remaining())
            .groupBy("cust_no", F.col("prev_remaining").alias("prev"), "days_since_prev")
            .agg(F.count("*").alias("lines")))


def adherence_updater(articles: DataFrame, molecules: DataFrame,
                      out_dir: str) -> Callable[[DataFrame, int], None]:
    """The step that takes a batch of order lines into the tables under ``out_dir``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = classify_lines(batch, articles, molecules).select(
            "cust_no", "pharm_no", "product_atc", "mixed_dot", *HISTORY_ORDER,
            F.pmod(F.hash("cust_no"), F.lit(PARTS)).alias("part"))
        write_batch(lines.hint("rebalance", "part"), f"{out_dir}/lines", batch_id, "part")
        received = batch.sparkSession.read.schema(lines.schema.add("batch_id", "long")).parquet(
            f"{out_dir}/lines").where(F.col("batch_id") <= batch_id)
        new = received.where(F.col("batch_id") == batch_id)
        write_batch(product_dots(new), f"{out_dir}/dots", batch_id)
        parts = [row["part"] for row in new.select("part").distinct().collect()]
        histories = received.where(F.col("part").isin(parts)).join(
            new.select("cust_no").distinct(), "cust_no", "left_semi")
        write_batch(refill_gaps(histories), f"{out_dir}/gaps", batch_id)

    return process


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The adherence report over all lines received so far."""
    medians = (spark.read.schema(DOTS).parquet(f"{out_dir}/dots").groupBy(*PRODUCT_KEYS)
               .agg(F.percentile("mixed_dot", 0.5, F.col("lines")).alias("median"))
               .select(F.struct(*PRODUCT_KEYS).alias("prev"), "median"))
    gaps = spark.read.schema(GAPS).parquet(f"{out_dir}/gaps")
    latest = gaps.groupBy("cust_no").agg(F.max("batch_id").alias("batch_id"))
    lines = (gaps.join(latest, ["cust_no", "batch_id"])
             .join(medians, "prev", "left")
             .withColumn("refill_ratio", F.try_divide("days_since_prev", "median"))
             .withColumns(adherence_columns())
             .withColumn("line", F.explode(F.sequence(F.lit(1).cast("long"), "lines"))))
    return customer_adherence(lines)
