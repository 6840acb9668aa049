"""The adherence report straight from the CSV files of an order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refillwise.operators.enrich import classify_lines
from refillwise.operators.refill import adherence_report, refill_lines
from refillwise.session import work_dir
from refillwise.sources.extract import export_rows, read_export_files
from refillwise.sources.tables import ARTICLE_SCHEMA, MOLECULE_SCHEMA, read_csv_table

# The export has no order numbers. Lines that are equal in these columns can
# change places without changing any value of the report.
EXPORT_ORDER = ["transaction_dte", "pharm_no", "product_atc"]


def csv_adherence_run(spark: SparkSession, export: str, articles: str, molecules: str,
                      quarantine: str | None = None) -> DataFrame:
    """Refill adherence per customer from the CSV files under ``export``.

    ``articles`` and ``molecules`` are CSV tables with a header; a malformed
    row in them fails the run. Faulty lines of the export count with the cells
    that are valid, and are written to the Parquet table ``quarantine``, by
    default in the working folder, with their file and unchanged text.
    """
    rows = export_rows(read_export_files(spark, export))
    rows.where("faulty").select("file_name", "text").write.parquet(quarantine or work_dir(spark, "quarantine"))
    classified = classify_lines(rows.drop("file_name", "text", "faulty"),
                                read_csv_table(spark, articles, ARTICLE_SCHEMA),
                                read_csv_table(spark, molecules, MOLECULE_SCHEMA))
    return adherence_report(refill_lines(classified, order=EXPORT_ORDER))
