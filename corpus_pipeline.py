"""Prepares a document table for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``:
the documents that the step before kept, and the folder with the ``labels``
and ``benchmark`` tables. All but the last return the columns of ``docs``.
``run`` writes the result of every step to the shared working folder and reads
it back for the next one, so a lost executor never repeats earlier steps.

Null and empty texts pass all steps as texts without words; repeated rows stay
until near copies are dropped, which keeps one of them. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.llm import bpe, contamination, lines, similarity, toxicity
from refillwise.llm.common import stored

MAX_TOXICITY = 0.3
# Documents that a Python worker holds at a time.
BATCH_ROWS = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are unlikely to be toxic."""
    model = toxicity.ToxicityModel.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select(F.struct("*").alias("doc"), model.score("text").alias("toxicity"))
    return scored.where(F.col("toxicity.score") < MAX_TOXICITY).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one."""
    kept = lines.drop_shared_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return similarity.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages to a notable share."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contamination.find_contamination(docs, benchmark)
    return found.where(~F.col("contaminated")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    coded = docs.select("doc_id", "text", bpe.round_trip("text").alias("coded"))
    return coded.select("doc_id", "coded.tokens", F.size("coded.tokens").cast("long").alias("n_tokens"),
                        (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name, BATCH_ROWS)
    return docs
