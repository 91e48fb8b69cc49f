"""CSV, JSON document and workbook round trips through real files."""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from bankfeeds.plans import files as file_jobs
from bankfeeds.plans import purchases
from bankfeeds.schemas import PURCHASE_DOCUMENT
from bankfeeds.sources.csv_tables import read_table_csv, write_table_csv
from bankfeeds.sources.documents import read_documents, write_documents
from tests.conftest import assert_same, data_dir

ODD_TEXT = [None, "", " lead", "trail\t", 'quote "x"', "comma, here", "line\nbreak", "crlf\r\nx",
            "ünïcødé ✓", "  ", "\u0000"[:0] + "tab\tinside"]


def test_csv_round_trip_keeps_every_value(spark):
    rows = [(i, v) for i, v in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "id long, v string")
    out = os.path.join(tempfile.mkdtemp(), "t")
    assert write_table_csv(df, out, ["id", "v"])
    back = read_table_csv(spark, out, "id long, v string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_empty_header_or_nothing(spark):
    df = spark.createDataFrame([], "a string, b long")
    root = tempfile.mkdtemp()
    assert write_table_csv(df, f"{root}/h", ["b", "a"])
    texts = [open(f"{root}/h/{f}").read() for f in os.listdir(f"{root}/h") if f.endswith(".csv")]
    assert texts and all(t == "b,a\n" for t in texts)
    assert not write_table_csv(df, f"{root}/n", skip_empty=True)
    assert not os.path.exists(f"{root}/n")


def test_write_table_csv_job(spark):
    d = data_dir("odd")
    lines = spark.read.parquet(f"{d}/statement_lines.parquet")
    assert_same(file_jobs.write_table_csv_job(spark, d), lines.collect(), lines.columns)


def test_documents_round_trip(spark):
    d = data_dir("odd")
    docs = purchases.purchase_documents(purchases.purchases(spark, d))
    for per_key in (False, True):
        out = os.path.join(tempfile.mkdtemp(), "docs")
        write_documents(docs, out, "customer_id", per_key)
        back = read_documents(spark, out, PURCHASE_DOCUMENT).select("customer_id", "Transactions")
        assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))
    lines = spark.read.parquet(f"{d}/purchases.parquet").filter(F.col("customer_id").isNotNull())
    exploded = docs.select("customer_id", F.explode("Transactions").alias("t")).select(
        "customer_id", "t.*")
    assert exploded.count() == lines.count()
    assert exploded.exceptAll(lines.select(*exploded.columns)).count() == 0


def test_documents_keep_file_order(spark):
    rows = [(3, "c1", "x"), (1, "c1", "y"), (2, "c1", "y"), (5, None, "z"), (4, "c2", None)]
    df = spark.createDataFrame(
        [(n, c, cat, "i", 1, Decimal("1.50"), Decimal("1.50"), None, None, "01/02/2024")
         for n, c, cat in rows],
        "line_no long, customer_id string, category string, item string, quantity long, "
        "price_per_unit decimal(28,6), total_spent decimal(28,6), payment_method string, "
        "location string, transaction_date string")
    got = {r.customer_id: [t.category for t in r.Transactions]
           for r in purchases.purchase_documents(df).collect()}
    assert got == {"c1": ["y", "y", "x"], "c2": [None]}


def _workbook(cells_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" r:id="rId8"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/other.xml"/>'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/first.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/first.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{cells_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml",
                   f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   '<is><t>wrong sheet</t></is></c></row></sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
    return buf.getvalue()


def test_union_feeds_tags_rows(spark):
    from bankfeeds.operators.feeds import union_feeds
    a = spark.createDataFrame([("t1", 1), ("t1", 1)], "id string, v long")
    b = spark.createDataFrame([(2, "t2")], "v long, id string")
    got = sorted((r.institution_id, r.id, r.v) for r in union_feeds({"ins_a": a, "ins_b": b}).collect())
    assert got == [("ins_a", "t1", 1), ("ins_a", "t1", 1), ("ins_b", "t2", 2)]


def test_csv_columns_keep_their_names_in_any_order(spark):
    from tests.conftest import data_dir

    from bankfeeds.plans.files import write_table_csv_job
    from bankfeeds.runtime import load_table

    columns = ["balance", "statement_id", "row_pos"]
    tables = data_dir("sf0.001")
    back = write_table_csv_job(spark, tables, columns=columns)
    assert back.columns == columns
    assert back.exceptAll(load_table(spark, tables, "statement_lines").select(*columns)).isEmpty()


def test_documents_keep_empty_and_null_keys_apart(spark, tmp_path):
    docs = spark.createDataFrame([("", 1), (None, 2), ("a/b", 3), ("007", 4)], "id string, v long")
    write_documents(docs, str(tmp_path / "out"), "id", per_key=True)
    back = read_documents(spark, str(tmp_path / "out"), "id string, v long")
    assert {r.v: r.id for r in back.collect()} == {1: "", 2: None, 3: "a/b", 4: "007"}


def test_feeds_combine_by_column_name(spark, tmp_path):
    from bankfeeds.sources.csv_tables import read_feeds, write_table_csv
    rows = spark.createDataFrame([("t1", " a,\"b\"\nc "), ("t1", " a,\"b\"\nc "), (None, "")], "id string, note string")
    write_table_csv(rows, str(tmp_path / "x"))
    write_table_csv(rows, str(tmp_path / "y"), ["note", "id"])
    got = read_feeds(spark, {"x": str(tmp_path / "x"), "y": str(tmp_path / "y")}, {"id": "string", "note": "string"})
    want = [(feed, *r) for feed in "xy" for r in rows.collect()]
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))


def test_one_column_keeps_nulls_and_empty_texts(spark):
    from bankfeeds.sources.csv_tables import export_csv
    rows = [("a",), (None,), ("",), (" ",), ("null",), ('"',), (None,)]
    df = spark.createDataFrame(rows, "only string")
    got = export_csv(df, tempfile.mkdtemp() + "/csv", ["only"], False)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect()))
    numbers = spark.createDataFrame([(1,), (None,)], "n long")
    assert export_csv(numbers, tempfile.mkdtemp() + "/csv", ["n"], False).count() == 2
