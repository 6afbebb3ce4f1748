"""Workbook imports, report files and downloaded responses, on inputs the tests build (all made up)."""

from __future__ import annotations

import io
import json
import os
import tracemalloc
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from storeledger.operators import imports as I
from storeledger.sources import xlsx
from storeledger.sources.files import mounted, pending_deliveries, write_report_files
from storeledger.sources.responses import decrypt_payloads, parse_envelopes
from storeledger.sources.workbooks import read_workbooks, write_workbooks

D = Decimal


def test_adjustment_import_signs_and_rejects(spark, scratch_dir):
    rows = [["Barcode", "", "", "", "", "Qty"], ["4800000000011", "", "", "", "", "5"],
            ["4800000000028.0", "", "", "", "", "-2.5"], ["4800000000011", "", "", "", "", "0"],
            ["4800000000011", "", "", "", "", None], ["0000", "", "", "", "", "3"]]
    os.makedirs(os.path.join(scratch_dir, "in"))
    with open(os.path.join(scratch_dir, "in", "count-b001.xlsx"), "wb") as fh:
        fh.write(xlsx.write_workbook([("Cover", [["x"]]), ("Count", rows)]))
    item = spark.createDataFrame([("A", "4800000000011"), ("B", "4800000000028")], "item_id string, barcode string")
    book = read_workbooks(spark, os.path.join(scratch_dir, "in"), sheet=1)
    headers, lines, rejects = I.import_adjustments(book, item, "2025-01-01")
    assert sorted((r.item_id, r.credit_qty, r.debit_qty) for r in lines.collect()) == [
        ("A", D("5.0000"), D("0.0000")), ("B", D("0.0000"), D("2.5000"))]
    assert sorted(r.reason for r in rejects.collect()) == ["not_a_number", "not_a_number", "unknown_barcode",
                                                          "zero"]
    h = headers.first()
    assert (h.remark, h.lines) == ("count-b001.xlsx", 2)


def test_adjustments_post_to_the_branch_named_by_the_workbook(spark):
    lines = spark.createDataFrame(
        [("/in/B001.xlsx", 3, "A", D("2"), D("0")), ("/in/B001.xlsx", 2, "A", D("0"), D("5")),
         ("/in/B001-2.xlsx", 1, "A", D("1"), D("0")), ("/in/B002.xlsx", 1, "A", D("4"), D("0")),
         ("/in/B002.xlsx", 2, "B", D("0"), D("1.5"))],
        "path string, row_no int, item_id string, credit_qty decimal(18,4), debit_qty decimal(18,4)")
    ledger = spark.createDataFrame(
        [("B001", "A", 7, "SO1", D("10")), ("B002", "A", 1, "B002.xlsx", D("3"))],
        "branch_code string, item_id string, ledger_no bigint, source_no string, on_hand decimal(18,4)")
    got = I.post_adjustments(lines, ledger, "2025-01-01").collect()
    assert sorted((r.branch_code, r.item_id, r.ledger_no, r.source_no, r.qty_in, r.qty_out, r.on_hand)
                  for r in got) == [
        ("B001", "A", 8, "B001-2.xlsx", D("0.0000"), D("1.0000"), D("9.0000")),
        ("B001", "A", 9, "B001.xlsx", D("5.0000"), D("0.0000"), D("14.0000")),
        ("B001", "A", 10, "B001.xlsx", D("0.0000"), D("2.0000"), D("12.0000")),
        ("B002", "B", 1, "B002.xlsx", D("1.5000"), D("0.0000"), D("1.5000"))]
    assert {r.branch_code for r in I.post_adjustments(lines, ledger, "2025-01-01", branch="W001").collect()} == {
        "W001"}


def test_unit_conversions_are_typed(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "in"))
    with open(os.path.join(scratch_dir, "in", "conv.xlsx"), "wb") as fh:
        fh.write(xlsx.write_workbook([("A", []), ("B", [["P1", 1, 12, "C1", 12], ["P2", "x", 6, "C2", 6]])]))
    got = I.load_unit_conversions(read_workbooks(spark, os.path.join(scratch_dir, "in"), sheet=1)).collect()
    assert [(r.parent_id, r.parent_qty, r.factor, r.child_id) for r in got] == [
        ("P1", D("1.0000"), D("12.0000"), "C1"), ("P2", None, D("6.0000"), "C2")]


def test_date_cells_are_read_as_dates():
    plain = xlsx.write_workbook([("A", [[45292, 45292.75, 45292, 45292]])])
    styles = (f'<styleSheet xmlns="{xlsx.NS["m"]}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
              '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
              '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    styled = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(plain)) as old, zipfile.ZipFile(styled, "w") as new:
        for name in set(old.namelist()) - {"xl/styles.xml"}:
            text = old.read(name).decode()
            for ref, style in (("A1", 1), ("B1", 2), ("C1", 3)):
                text = text.replace(f'<c r="{ref}">', f'<c r="{ref}" s="{style}">')
            new.writestr(name, text)
        new.writestr("xl/styles.xml", styles)
    [(_, [(_, cells)])] = xlsx.read_sheets(styled.getvalue())
    assert cells == ["2024-01-01", "2024-01-01 18:00:00", "45292", "45292"]


def test_rows_of_a_workbook_pass_through_without_being_held(scratch_dir):
    rows = ((f"48{i:011d}", None, Decimal(i)) for i in range(20_000))
    tracemalloc.start()
    try:
        with open(os.path.join(scratch_dir, "large.xlsx"), "wb") as out:
            xlsx.save_workbook(out, [("Cover", []), ("Count", rows)])
        with open(os.path.join(scratch_dir, "large.xlsx"), "rb") as saved:
            data = saved.read()
        total = sum(int(cells[2]) for _, sheet in xlsx.stream_sheets(data) for _, cells in sheet)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == sum(range(20_000)) and [name for name, _ in xlsx.read_sheets(data)] == ["Cover", "Count"]
    assert peak < 10_000_000  # the rows alone take more than that


def test_report_files_and_resend_list(spark, scratch_dir):
    files = spark.createDataFrame(
        [("10001234", "T1", "2024-07-03", "12340703.011", "01x\n"), ("10001234", "T1", "2023-07-03", "12340703.011",
                                                                     "01y\n")],
        "tenant_id string, terminal_id string, business_date string, file_name string, content string")
    manifest = write_report_files(files, os.path.join(scratch_dir, "out")).collect()
    paths = sorted(r.path for r in manifest)
    assert [open(p).read() for p in paths] == ["01y\n", "01x\n"]
    assert all("/10001234/" in p for p in paths) and {p.split("/")[-2] for p in paths} == {"2023", "2024"}
    receipts = spark.createDataFrame([(paths[0], "success"), (paths[1], "error")], "path string, status string")
    pending = pending_deliveries(spark.createDataFrame(manifest), receipts).collect()
    assert [r.path for r in pending] == [paths[1]]


def test_only_mounted_folders_take_named_files():
    assert mounted("/data/a") == mounted("file:/data/a") == mounted("file:///data/a") == "/data/a"
    with pytest.raises(ValueError):
        mounted("hdfs://store/a")


def test_envelopes_are_typed_and_errors_rejected(spark):
    from pyspark.sql.types import DecimalType, StringType, StructField, StructType
    schema = StructType([StructField("partner_id", StringType()), StructField("service_charge", DecimalType(18, 2))])
    responses = spark.createDataFrame([
        ("r1", json.dumps({"result": "success", "delivery_partner": [
            {"partner_id": "A", "service_charge": "5.00"}, {"partner_id": "B", "service_charge": "oops"}]})),
        ("r2", json.dumps({"result": "error", "delivery_partner": [{"partner_id": "C"}]}))],
        "response_no string, response string")
    tables, rejects = parse_envelopes(responses, {"delivery_partner": schema})
    assert [(r.partner_id, r.service_charge, r.position) for r in tables["delivery_partner"].collect()] == [
        ("A", D("5.00"), 0), ("B", None, 1)]
    assert [r.response_no for r in rejects.collect()] == ["r2"]


def test_decrypt_round_trip(spark):
    from pyspark.sql.types import StringType, StructField, StructType
    key = "fedcba9876543210"  # made-up key for the test
    payload = F.base64(F.expr(f"aes_encrypt(CAST('{{\"employee_id\": \"E1\"}}' AS BINARY), '{key}', 'GCM')"))
    ok = spark.range(1).select(F.lit("r1").alias("response_no"),
                               F.to_json(F.struct(F.lit("success").alias("result"), payload.alias("payload")))
                               .alias("response"))
    bad = spark.createDataFrame([("r2", json.dumps({"result": "error", "error": {"message": "not found"}}))],
                                "response_no string, response string")
    records, failures = decrypt_payloads(ok.unionByName(bad), key,
                                         StructType([StructField("employee_id", StringType())]))
    assert [(r.response_no, r.employee_id) for r in records.collect()] == [("r1", "E1")]
    assert [(r.response_no, r.message) for r in failures.collect()] == [("r2", "not found")]


def test_scan_table_types_loose_columns(spark, scratch_dir):
    from pyspark.sql.types import BooleanType, DecimalType, StringType, StructField, StructType
    from storeledger.sources.tables import scan_table
    path = os.path.join(scratch_dir, "loose")
    spark.createDataFrame([("A", "1", "12.50"), ("B", "0", "x")], "item_id string, active string, price string") \
        .write.parquet(path)
    schema = StructType([StructField("item_id", StringType()), StructField("active", BooleanType()),
                         StructField("price", DecimalType(18, 2))])
    got = sorted(tuple(r) for r in scan_table(spark, path, schema).collect())
    assert got == [("A", True, D("12.50")), ("B", False, None)]


def test_stock_on_hand_names_from_lookups(spark):
    from storeledger.operators.transfers import stock_on_hand
    item = spark.createDataFrame([("I1", "b", "d", "BR1", "M1", "RM", "PC")],
                                 "item_id string, barcode string, description string, brand_id string, "
                                 "model_id string, item_type string, measure_id string")
    stock = spark.createDataFrame([("B001", "I1", D("2"), None), ("B002", "I1", D("0"), 3)],
                                  "branch_code string, item_id string, on_hand decimal(18,4), ledger_no bigint")
    brands = spark.createDataFrame([("BR1", "Acme")], "code string, name string")
    rows = stock_on_hand(item, stock, lookups={"brand_id": brands}).collect()
    assert [(r.branch_code, r.ledger_no, r.brand_id_name) for r in rows] == [("B001", 0, "Acme")]


def test_rewriting_a_workbook_adds_no_copy_but_other_bytes_get_a_new_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    rows = spark.createDataFrame([("B001", 1, "A"), ("B001", 2, "B")], "branch string, n int, item string")

    def write(df):
        return {(r.workbook, os.path.basename(r.path), r.rows)
                for r in write_workbooks(df, "branch", ["n"], ["n", "item"], folder).collect()}

    first = write(rows)
    again = write(rows)  # the same group written a second time, as a retried task does
    assert first == again == {("B001", "B001.xlsx", 2)}
    assert sorted(f for f in os.listdir(folder)) == ["B001.xlsx"]
    other = write(rows.filter("n = 1"))
    assert other == {("B001", "B001-1.xlsx", 1)}
    assert sorted(os.listdir(folder)) == ["B001-1.xlsx", "B001.xlsx"]
    got = read_workbooks(spark, folder).filter("row_no > 1").select("path", "cells").collect()
    assert sorted((os.path.basename(r.path), tuple(r.cells)) for r in got) == [
        ("B001-1.xlsx", ("1", "A")), ("B001.xlsx", ("1", "A")), ("B001.xlsx", ("2", "B"))]
