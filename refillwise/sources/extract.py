"""Parse raw CSV export lines into typed order-line rows.

The export arrives as text lines (``file_name``, ``line_no``, ``text``).
Line 1 of each file is the header. Every other line becomes one row: fields
are split with a declared all-string schema (quoted fields may hold commas,
a doubled quote is one quote), extra fields are ignored and missing trailing
fields are null. Typed cells are then validated strictly - a value with
blanks around it, another date layout, an impossible calendar date or text
in a number becomes null while the row is kept. Strings are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of the order-line export, in file order, with each column's type.
EXPORT_COLUMNS = [
    ("cust_no", "bigint"),
    ("transaction_dte", "date"),
    ("pharm_no", "bigint"),
    ("official_pharmacode", "bigint"),
    ("product_atc_who", "string"),
    ("product_atc_ephmra", "string"),
    ("mixed_dot", "double"),
    ("product_dot_unit_pcg", "double"),
    ("days_since_last_order", "bigint"),
    ("product_segment", "string"),
    ("product_type", "string"),
    ("adr_typ", "string"),
    ("product_company", "string"),
    ("main_supplier", "string"),
    ("product_basename", "string"),
]

RAW_SCHEMA = ", ".join(f"`{name}` string" for name, _ in EXPORT_COLUMNS)
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def typed_cell(raw: Column, kind: str) -> Column:
    """Strictly convert one text cell; anything not exactly valid is null."""
    if kind == "bigint":
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))
    if kind == "double":
        return F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double"))
    if kind == "date":
        return F.when(raw.rlike(DATE_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    return raw


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines below the header of every CSV file under ``path``, unchanged.

    Returns ``file_name`` and ``text``. The header is the first line of a file;
    blank lines are skipped. Large files are read in splits.
    """
    whole_line = {"sep": "\u0001", "quote": "", "escape": "", "header": "true"}
    lines = spark.read.schema("text string").options(**whole_line).option("recursiveFileLookup", "true").csv(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "text")


def export_rows(lines: DataFrame) -> DataFrame:
    """``lines`` with the typed columns of their ``text`` and a ``faulty`` flag.

    A line is faulty if it has more or fewer fields than the header, or a
    cell that is not empty but not valid either. It keeps the valid cells.
    """
    raw = F.from_csv(F.col("text"), f"{RAW_SCHEMA}, _ragged string",
                     {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_ragged"})
    parsed = lines.withColumn("_r", raw)
    faulty, cells = F.col("_r._ragged").isNotNull(), {}
    for name, kind in EXPORT_COLUMNS:
        text = F.col(f"_r.`{name}`")
        text = F.when(text != "", text)
        cells[name] = typed_cell(text, kind)
        if kind != "string":
            faulty |= text.isNotNull() & cells[name].isNull()
    return parsed.withColumns({**cells, "faulty": faulty}).drop("_r")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-header export line, keyed by file and line.

    A narrow, per-row transformation: it runs where the text is read, with
    no shuffle, and works the same on a batch table and on a stream.
    """
    return export_rows(lines.where(F.col("line_no") > 1)).select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), *[name for name, _ in EXPORT_COLUMNS])
