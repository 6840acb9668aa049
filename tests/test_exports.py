"""The adherence report from CSV files, against SQL over the same lines."""

import os
import random

import duckdb
import pytest

from refillwise.plans import sql
from refillwise.plans.exports import csv_adherence_run
from refillwise.sources.extract import export_rows, read_export_files
from refillwise.sources.tables import ARTICLE_SCHEMA, MOLECULE_SCHEMA, read_csv_table
from tests.oracle import rows_of, spark_rows


@pytest.fixture(scope="module")
def tables(data_root):
    con = duckdb.connect()
    for name in ("order_extract_lines", "articles", "molecules"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{data_root}/sf0.01/{name}.parquet')")
    con.execute("CREATE TABLE typed AS " + sql.statement("ingest_order_extract"))
    return con


def write_export(con, folder, shuffle=None):
    """Text files as exported; ``shuffle`` mixes the lines below each header and renames the files."""
    files = {}
    for name, text in con.execute("SELECT file_name, text FROM order_extract_lines ORDER BY file_name, line_no").fetchall():
        files.setdefault(name, []).append(text)
    os.makedirs(f"{folder}/export")
    for i, (name, lines) in enumerate(files.items()):
        if shuffle:
            lines[1:] = shuffle.sample(lines[1:], len(lines) - 1)
            name = f"{len(files) - i}.csv"
        with open(f"{folder}/export/{os.path.basename(name)}", "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    for name in ("articles", "molecules"):
        con.execute(f"COPY {name} TO '{folder}/{name}.csv' (HEADER)")
    return [f"{folder}/export", f"{folder}/articles.csv", f"{folder}/molecules.csv"]


def test_report_equals_sql_and_ignores_line_order(spark, tables, tmp_path):
    # A history order by product and class, put in the place of the order numbers.
    tables.execute("""CREATE OR REPLACE VIEW order_lines AS SELECT *, coalesce(pharm_no, -1) AS ord_no,
        coalesce(substr(product_atc_ephmra, 1, 6), '') AS ord_line_no, 0 AS extract_ts FROM typed""")
    want = tables.execute(sql.statement("refill_adherence_report")).df()
    for folder, shuffle in (("plain", None), ("mixed", random.Random(3))):
        paths = write_export(tables, f"{tmp_path}/{folder}", shuffle)
        found = csv_adherence_run(spark, *paths, f"{tmp_path}/{folder}/quarantine")
        columns, rows = spark_rows(found)
        assert rows == rows_of(want.to_dict("records"), columns) and len(rows) > 50
        faulty = spark.read.parquet(f"{tmp_path}/{folder}/quarantine").select("text").collect()
        known = {t for t, in tables.execute("SELECT text FROM order_extract_lines").fetchall()}
        assert faulty and {r["text"] for r in faulty} <= known


def test_faulty_lines_are_told_apart(spark, tmp_path):
    # Made-up export lines: three good ones, then one of each fault.
    good = ['1,2024-01-02,5,6,A,B,1.5,,3,s,t,u,"Comp, ""X""",v,w', "1,,,,,,,,,,,,,,", '1,2024-01-02,5,6,A,B,1.5,,3,s,t,u,," v ",w']
    bad = ["1,2024-02-30,,,,,,,,,,,,,", " 1,,,,,,,,,,,,,,", "1,,,,,,abc,,,,,,,,", "1,,,,,,,,,,,,", "1,,,,,,,,,,,,,,,x"]
    (tmp_path / "a.csv").write_text("\n".join(["header", *good, *bad]) + "\n")
    rows = {r["text"]: r for r in export_rows(read_export_files(spark, str(tmp_path))).collect()}
    assert {t: r["faulty"] for t, r in rows.items()} == {t: t in bad for t in good + bad}
    assert rows[good[0]]["product_company"] == 'Comp, "X"' and rows[good[2]]["main_supplier"] == " v "
    assert rows[bad[2]]["cust_no"] == 1 and rows[bad[2]]["mixed_dot"] is None


@pytest.mark.parametrize("text", ["ART_ANR,mol_text,mono_combi\n1,a,MONO\n2,b\n", "ART_ANR,mol_text,mono_combi\nx,a,MONO\n",
                                  "ART_ANR,mono_combi,mol_text\n1,a,MONO\n"])
def test_malformed_catalogues_fail(spark, tmp_path, text):
    (tmp_path / "molecules.csv").write_text(text)
    with pytest.raises(Exception):
        read_csv_table(spark, str(tmp_path / "molecules.csv"), MOLECULE_SCHEMA).select("ART_ANR").collect()


def test_catalogue_reads_back(spark, tables, tmp_path):
    tables.execute(f"COPY articles TO '{tmp_path}/articles.csv' (HEADER)")
    found = read_csv_table(spark, f"{tmp_path}/articles.csv", ARTICLE_SCHEMA)
    assert found.count() == tables.execute("SELECT count(*) FROM articles").fetchone()[0]
