"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.session import work_dir

# Everything in ASCII that is neither a letter nor a digit parts two words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column) -> Column:
    """The words of a text in their own case; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def content_key(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes that together identify the values."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)]


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3:``) and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)


def stored(df: DataFrame, name: str, batch_rows: int | None = None,
           file_rows: int = 0) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later readers scan the files instead of computing the rows again, also
    after an executor is lost, and Spark knows the true size of the table.
    The shuffle files of the job are not needed any more and are freed.
    ``batch_rows`` bounds the rows that a Python worker gets at a time, for
    rows with long texts. ``file_rows`` bounds the rows of a file and so those
    that Spark decodes at a time, for rows with long arrays.
    """
    spark = df.sparkSession
    path, settings = work_dir(spark, name), {FREE_SHUFFLES: "true"}
    if batch_rows:
        settings[BATCH_ROWS] = str(batch_rows)
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
