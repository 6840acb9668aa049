"""Parquet and CSV readers for the input tables.

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the scan, so readers never select more than the caller uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = "order_lines"
ARTICLES = "articles"
MOLECULES = "molecules"
EXTRACT_LINES = "order_extract_lines"

ARTICLE_SCHEMA = ("PHARMACODE long, ART_ANR long, ART_BASENAME string, ART_FULLNAME string, "
                  "ART_FORM string, CONCT string, ART_MULTIPL double")
MOLECULE_SCHEMA = "ART_ANR long, mol_text string, mono_combi string"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_versions(spark: SparkSession, base_dir: str, *names: str) -> tuple:
    """Path, modification time and size of every file of some tables."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(base_dir, name) for name in names]))
    return tuple(sorted(map(tuple, files.select("path", "modificationTime", "length").collect())))


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally projected."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


def read_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ARTICLES)


def read_molecules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MOLECULES)


def read_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXTRACT_LINES)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Strict read of a CSV table with a header.

    Fails on a header that does not name the columns of ``schema`` in their
    order and on any malformed row, also where only some columns are used.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("enforceSchema", False).option("columnPruning", False)
            .option("mode", "FAILFAST").csv(path))
