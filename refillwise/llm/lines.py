"""Removal of lines that many documents share, such as menus and licences.

Lines are compared by a key: blanks at both ends stripped, A-Z lower-cased.
A key of at least ``min_chars`` characters that occurs in ``min_docs``
documents or more loses its lines everywhere except in the document with the
largest id that holds it. All other lines stay in place.

Keys travel as hashes and are combined before each shuffle, so a line that
stands in a large share of all documents costs one row per task, not one per
document. Texts are shuffled at most once, to meet their list of lost lines.

Defined results: a null or empty text is one empty line. Rows without an id
keep all their lines and do not count as documents. Repeated rows count once
and are each cleaned. Existing columns named like the added ones are replaced.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import ascii_lower, content_key, stored

BLANKS = " \t\n\x0b\x0c\r"


def _without_lines(texts: pa.Array, lost: pa.Array) -> pa.Array:
    kept = []
    for text, gone in zip(texts, lost):
        gone = set(gone.as_py() or ())
        lines = (text.as_py() or "").split("\n")
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return pa.array(kept, type=pa.string())


_without_lines.__annotations__ = {"texts": pa.Array, "lost": pa.Array, "return": pa.Array}


def long_lines(docs: DataFrame, min_chars: int = 20,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Long lines with their place: one row per line that can be lost.

    Columns: the two hashes of the row's id and text (``row_a``, ``row_b``),
    ``doc``, ``position`` and the two hashes of the line's key.
    """
    row_a, row_b = content_key(F.col(doc_id), F.col(text))
    line = docs.where(F.col(doc_id).isNotNull()).select(
        row_a.alias("row_a"), row_b.alias("row_b"), F.col(doc_id).alias("doc"),
        F.posexplode(F.split(F.col(text), "\n")).alias("position", "line"))
    key = line.select("row_a", "row_b", "doc", "position",
                      F.btrim("line", F.lit(BLANKS)).alias("key"))
    key_a, key_b = content_key(ascii_lower(F.col("key")))
    return key.where(F.length("key") >= min_chars).select(
        "row_a", "row_b", "doc", "position", key_a.alias("key_a"), key_b.alias("key_b"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with cleaned texts, plus ``n_lines`` (before) and ``n_dropped``."""
    lines = long_lines(docs, min_chars, doc_id, text)
    frequent = stored(
        lines.groupBy("key_a", "key_b", "doc").agg(F.lit(1).alias("one"))
        .groupBy("key_a", "key_b")
        .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs).drop("n_docs"), "shared-lines")
    lost = (lines.join(frequent, ["key_a", "key_b"]).where(F.col("doc") != F.col("keeper"))
            .groupBy("row_a", "row_b").agg(F.collect_set("position").alias("lost")))

    row_a, row_b = content_key(F.col(doc_id), F.col(text))
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    whole = docs.select(F.struct(*columns).alias("doc"), row_a.alias("row_a"), row_b.alias("row_b"))
    old = F.col("doc").getField(text)
    cut = F.arrow_udf(_without_lines, "string")(F.when(F.col("lost").isNotNull(), old), F.col("lost"))
    return (whole.join(lost, ["row_a", "row_b"], "left")
            .withColumn("cut", cut)
            .select(*(F.when(F.col("lost").isNull(), F.coalesce(old, F.lit("")))
                      .otherwise(F.col("cut")).alias(c) if c == text
                      else F.col("doc").getField(c).alias(c) for c in columns),
                    F.size(F.split(F.coalesce(old, F.lit("")), "\n")).cast("long").alias("n_lines"),
                    F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped")))
