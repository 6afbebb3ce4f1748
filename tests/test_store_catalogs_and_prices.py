"""Separate store catalogs, and price lists with real date cells."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from storeledger.operators import catalog as K
from storeledger.operators.imports import import_prices, latest_prices
from storeledger.sources.workbooks import read_workbooks, write_workbooks

ITEMS = "branch_code string, item_id string, barcode string, active boolean"


def test_ids_collide_only_within_a_store(spark):
    north = [("N001", "ABCDEF1", "1234567", False), ("N001", "ABCDEFX", None, True)]
    south = [("S001", "ABCDEF1", "1234567", False), ("S001", "short", None, False)]
    both = K.quarantine_keys(spark.createDataFrame(north + south, ITEMS), ["branch_code"])
    found = {(r.branch_code, r.item_id): (r.new_id, r.status) for r in both.collect()}
    assert found == {("N001", "ABCDEF1"): ("ABCDEFX", "collision"), ("S001", "ABCDEF1"): ("ABCDEFX", "ok"), ("S001", "short"): ("short", "ok")}
    alone = K.quarantine_keys(spark.createDataFrame(south, ITEMS), ["branch_code"])
    assert {tuple(r) for r in alone.collect()} == {tuple(r) for r in both.where("branch_code = 'S001'").collect()}

    moved = K.apply_quarantine(spark.createDataFrame(north + south, ITEMS), both, ["branch_code"])
    assert {tuple(r) for r in moved.collect()} == {
        ("N001", "ABCDEF1", "1234567", False), ("N001", "ABCDEFX", None, True), ("S001", "ABCDEFX", "123456X", True), ("S001", "short", None, True)}
    lines = spark.createDataFrame([("N001", "ABCDEF1"), ("S001", "ABCDEF1"), ("W001", "ABCDEF1"), ("S001", None)], "branch_code string, item_id string")
    rekeyed = K.rekey(lines, K.key_map(both, ["branch_code"]), scope=["branch_code"])
    assert {tuple(r) for r in rekeyed.collect()} == {("N001", "ABCDEF1"), ("S001", "ABCDEFX"), ("W001", "ABCDEF1"), ("S001", None)}


def test_cells_keep_their_kind(spark, scratch_dir):
    kinds = "book string, n bigint, day date, at timestamp_ntz, price decimal(18,2), ok boolean, note string"
    rows = [("a", 2, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 13, 45, 1), Decimal("10.50"), True, "x\r\n<y>"),
            ("a", 10, dt.date(1899, 1, 1), None, None, None, None), ("a", None, dt.date(1900, 3, 1), None, Decimal("0.07"), False, "")]
    header = ["n", "day", "at", "price", "ok", "note"]
    write_workbooks(spark.createDataFrame(rows, kinds), "book", ["day"], header, os.path.join(scratch_dir, "books")).collect()
    read = {r.row_no: r.cells for r in read_workbooks(spark, os.path.join(scratch_dir, "books")).collect()}
    assert read == {1: header, 2: ["10", "1899-01-01"], 3: [None, "1900-03-01", None, "0.07", "false", ""],
                    4: ["2", "2024-02-29", "2024-02-29 13:45:01", "10.50", "true", "x\r\n<y>"]}


def test_latest_price_is_the_highest_of_its_day(spark):
    item = spark.createDataFrame([("A", Decimal("1.00")), ("B", Decimal("2.00"))], "item_id string, unit_price decimal(18,2)")
    cells = [["item_id", "date", "price"], ["A", "2024-05-01", "9"], ["A", "2024-05-02", "3"], ["A", "2024-05-02", "4"], ["A", "2024-05-02", "4"],
             ["B", "2024-05-02"], ["a", "2024-05-02", "1"], ["B", "soon", "1"], []]
    rows = spark.createDataFrame([("/lists/n.xlsx", i + 1, c) for i, c in enumerate(cells)], "path string, row_no int, cells array<string>")
    prices, rejects = import_prices(rows, item)
    assert [tuple(r) for r in latest_prices(prices, item).collect()] == [("A", dt.date(2024, 5, 2), Decimal("1.00"), Decimal("4.00"), 4)]
    assert {(r.workbook, r.row_no, r.reason) for r in rejects.collect()} == {
        ("n.xlsx", 6, "no_price"), ("n.xlsx", 7, "unknown_item"), ("n.xlsx", 8, "no_date"), ("n.xlsx", 9, "no_price")}
