"""Writers for training splits and scored predictions."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_columns(df: DataFrame) -> list[str]:
    """Columns a CSV file can hold (no vectors, arrays, maps or structs)."""
    nested = (VectorUDT, T.ArrayType, T.MapType, T.StructType)
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, nested)]


NESTED = (T.ArrayType, T.MapType, T.StructType)
# Quotes are doubled, and blanks at the ends of a text are kept.
CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
       "ignoreTrailingWhiteSpace": False}
# Stands for a quoted empty text while reading, which Spark would take for a null.
EMPTY = "\uE000"


def write_splits(df: DataFrame, path: str, fmt: str = "csv", split_col: str = "split") -> None:
    """Write one folder per split value (``split=train`` ...), as CSV with a header.

    CSV holds lists, maps and structs as JSON text; ``read_splits`` turns them
    back. Every column is written.
    """
    if fmt == "csv":
        df = df.select(*(F.to_json(f.name).alias(f.name) if isinstance(f.dataType, NESTED)
                         else f.name for f in df.schema))
    options = CSV if fmt == "csv" else {}
    df.write.mode("overwrite").partitionBy(split_col).format(fmt).options(**options).save(path)


def read_splits(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "csv") -> DataFrame:
    """The rows that ``write_splits`` wrote, with the columns and types of ``schema``."""
    if fmt != "csv":
        return spark.read.format(fmt).schema(schema).load(path).select(*schema.names)
    stored = T.StructType([T.StructField(f.name, T.StringType()) if isinstance(f.dataType, NESTED)
                           else f for f in schema])
    rows = spark.read.schema(stored).options(**CSV, mode="FAILFAST", emptyValue=EMPTY).csv(path)

    def restored(field: T.StructField) -> Column:
        if isinstance(field.dataType, NESTED):
            return F.from_json(field.name, field.dataType)
        if isinstance(field.dataType, T.StringType):
            return F.when(F.col(field.name) == EMPTY, "").otherwise(F.col(field.name))
        return F.col(field.name)

    return rows.select(*(restored(f).alias(f.name) for f in schema))


def write_predictions(scored: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write scored rows without vector columns (CSV with a header)."""
    out = scored.select(*plain_columns(scored))
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        out.write.mode("overwrite").parquet(path)
