"""Small hand-worked cases, one per rule, built row by row (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.operators import catalog as K
from storeledger.operators import consumption as C
from storeledger.operators import ledger as L
from storeledger.operators import receivables as R
from storeledger.operators import register as Z
from storeledger.operators import review as V
from storeledger.operators import transfers as T
from tests.conftest import data_root

D = Decimal


@pytest.fixture(scope="module")
def schemas(spark):
    folder = os.path.join(data_root(), "sf0.001")
    names = ["item", "item_component", "sale", "sale_line", "branch", "branch_stock", "stock_ledger", "transfer",
             "transfer_line", "charge_invoice", "terminal", "shift_summary"]
    return {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")).schema for n in names}


def frame(spark, schemas, table, rows):
    """A table with the given rows; unspecified columns are null."""
    schema = schemas[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def day(s):
    return dt.date.fromisoformat(s)


def test_burger_recipe_consumes_components_only(spark, schemas):
    item = frame(spark, schemas, "item", [
        {"item_id": "BURGER", "has_bom": True}, {"item_id": "BUN"}, {"item_id": "BEEF"}])
    comps = frame(spark, schemas, "item_component", [
        {"item_id": "BURGER", "entry_no": 1, "component_id": "BUN", "quantity": D("1")},
        {"item_id": "BURGER", "entry_no": 2, "component_id": "BEEF", "quantity": D("0.15")}])
    lines = frame(spark, schemas, "sale_line", [
        {"sale_no": "B001S1", "entry_no": 1, "item_id": "BURGER", "sign": "+", "quantity": D("2")},
        {"sale_no": "B001S1", "entry_no": 2, "item_id": "BURGER", "sign": "+", "quantity": D("1")},
        {"sale_no": "B001S1", "entry_no": 3, "item_id": "BURGER", "sign": "-", "quantity": D("1")}])
    sales = spark.createDataFrame([("B001S1", day("2024-01-01"), "B001")], "sale_no string, txn_date date, "
                                                                            "branch_code string")
    basis = C.consumption_basis(sales, lines, item, comps)
    got = {r.item_id: r.quantity for r in C.branch_item_consumption(basis.consumption).collect()}
    assert got == {"BUN": D("3.0000"), "BEEF": D("0.4500")}


def test_archive_renumbers_after_history(spark, schemas):
    stock = frame(spark, schemas, "branch_stock", [
        {"branch_code": "B001", "item_id": "I", "begin_date": day("2024-05-31")}])
    ledger = frame(spark, schemas, "stock_ledger", [
        {"branch_code": "B001", "item_id": "I", "ledger_no": n, "txn_date": day(d)}
        for n, d in [(1, "2024-05-30"), (2, "2024-05-31"), (3, "2024-06-01")]])
    history = spark.createDataFrame([("B001", "I", 7)], "branch_code string, item_id string, history_no bigint")
    archived, live = L.archive_ledger(stock, ledger, history)
    assert sorted((r.ledger_no, r.history_no) for r in archived.collect()) == [(1, 8), (2, 9)]
    assert [r.ledger_no for r in live.collect()] == [3]


def test_beginning_date_pulled_back_to_first_receipt(spark, schemas):
    stock = frame(spark, schemas, "branch_stock", [
        {"branch_code": "B001", "item_id": "A", "begin_date": day("2024-06-10")},
        {"branch_code": "B001", "item_id": "S", "begin_date": day("2024-06-10")}])
    ledger = frame(spark, schemas, "stock_ledger", [
        {"branch_code": "B001", "item_id": "A", "ledger_no": 1, "txn_date": day("2024-06-05"), "source_code": "pcrc"},
        {"branch_code": "B001", "item_id": "S", "ledger_no": 1, "txn_date": day("2024-06-04"), "source_code": "SOLD"},
        {"branch_code": "B001", "item_id": "S", "ledger_no": 2, "txn_date": day("2024-06-05"), "source_code": "PCRC"}])
    got = L.fix_beginning_dates(stock, ledger, "2024-01-01").collect()
    assert [(r.item_id, r.new_date) for r in got] == [("A", day("2024-06-04"))]


def test_stale_orders_cancelled_at_sixty_days(spark):
    orders = spark.createDataFrame(
        [("P59", day("2024-11-02"), "0", None), ("P60", day("2024-11-01"), "1", None)],
        "order_no string, txn_date date, status string, remark string")
    receipts = spark.createDataFrame([(None,)], "order_no string")
    got = T.cancel_stale_orders(orders, receipts, "2024-12-31", 60).collect()
    assert [(r.order_no, r.new_status, r.new_remark) for r in got] == [("P60", "5", " NOT USED")]
    with pytest.raises(ValueError):
        T.cancel_stale_orders(orders, receipts, "2024-12-31", 0)


def test_recost_skips_unknown_items(spark, schemas):
    item = frame(spark, schemas, "item", [{"item_id": "KNOWN", "unit_price": D("10.00")}])
    transfer = frame(spark, schemas, "transfer", [{"transfer_no": "W0001", "total": D("99.00")}])
    lines = frame(spark, schemas, "transfer_line", [
        {"transfer_no": "W0001", "entry_no": 1, "item_id": "KNOWN", "quantity": D("2"), "cost": D("1.00")},
        {"transfer_no": "W0001", "entry_no": 2, "item_id": "GONE", "quantity": D("3"), "cost": D("4.00")}])
    recosted = T.recost_transfer_lines(transfer, lines, item)
    assert {(r.entry_no, r.new_cost, r.recosted) for r in recosted.collect()} == {
        (1, D("10.00"), True), (2, D("4.00"), False)}
    total = T.recost_transfer_totals(transfer, recosted).first()
    assert (total.new_total, total.known_lines) == (D("20.00"), 1)


def test_warehouse_empties_into_first_active_store(spark, schemas):
    branch = frame(spark, schemas, "branch", [
        {"branch_code": "B001", "active": False}, {"branch_code": "B002", "active": True},
        {"branch_code": "B003", "active": True}, {"branch_code": "W001"}, {"branch_code": "W002"}])
    item = frame(spark, schemas, "item", [{"item_id": i} for i in ("A0001", "A0002", "Z9999", "ZZZZ1")])
    stock = frame(spark, schemas, "branch_stock", [
        {"branch_code": "W001", "item_id": "ZZZZ1", "on_hand": D("1")},
        {"branch_code": "W001", "item_id": "A0002", "on_hand": D("2.5")},
        {"branch_code": "W001", "item_id": "Z9999", "on_hand": D("3")},
        {"branch_code": "W001", "item_id": "A0001", "on_hand": D("0")},
        {"branch_code": "W001", "item_id": "UNLISTED", "on_hand": D("9")},
        {"branch_code": "W002", "item_id": "A0001", "on_hand": D("-1")},
        {"branch_code": "B003", "item_id": "A0001", "on_hand": D("5")}])
    lines = T.transfer_all_stock(T.stock_on_hand(item, stock), T.warehouse_routes(branch))
    assert [(r.origin, r.destination, r.line_no, r.item_id, r.quantity) for r in lines.orderBy("line_no").collect()] == [
        ("W001", "B002", 1, "A0002", D("2.5000")), ("W001", "B002", 2, "Z9999", D("3.0000")),
        ("W001", "B002", 3, "ZZZZ1", D("1.0000"))]
    no_store = branch.filter(~F.col("branch_code").startswith("B"))
    assert T.transfer_all_stock(T.stock_on_hand(item, stock), T.warehouse_routes(no_store)).count() == 0


def test_quarantine_rejects_colliding_ids(spark, schemas):
    item = frame(spark, schemas, "item", [{"item_id": i, "barcode": i} for i in
                                          ["OLD001000001", "OLD001100001", "ABC", "POS000000001"]])
    got = {r.item_id: (r.new_id, r.status) for r in K.quarantine_keys(item).collect()}
    assert got == {"OLD001000001": ("OLD001X00001", "collision"), "OLD001100001": ("OLD001X00001", "collision"),
                   "ABC": ("ABC", "ok")}


def test_matching_fewest_lines_renamed_then_merged(spark, schemas):
    item = frame(spark, schemas, "item", [
        {"item_id": "OLD001X00001", "description": "Spicy Wings", "active": True},
        {"item_id": "OLD001X00002", "description": "spicy wings  ", "active": True}])
    counts = spark.createDataFrame([("OLD001X00001", 1), ("OLD001X00002", 4)], "item_id string, sale_lines int")
    mapping = spark.createDataFrame(
        [("f", 2, "Spicy Wings", "POS900000001", "4800000000011", "Spicy Wings", "Spicy Wings", "0101", D("9"))] * 1
        + [("f", 3, "Spicy Wings", "POS900000001", "4800000000011", "Spicy Wings", "Spicy Wings", "0101", D("9"))],
        "path string, row_no int, old_description string, new_id string, new_barcode string, "
        "new_description string, short_name string, category string, price decimal(18,2)")
    got = {r.temp_id: r.action for r in V.match_temp_items(mapping, item, counts).collect()}
    assert got == {"OLD001X00001": "rename", "OLD001X00002": "merge"}


def test_net_amount_and_advance_numbers(spark, schemas):
    inv = frame(spark, schemas, "charge_invoice", [
        {"invoice_no": "I1", "client_id": "E1", "charge_no": "C1", "source_no": "B001000000000001",
         "amount": D("500.00"), "discount": D("20.00"), "vat_discount": D("10.00"),
         "disability_discount": D("5.00"), "billed": False},
        {"invoice_no": "I2", "client_id": "E2", "charge_no": "C0", "source_no": "B001000000000002",
         "amount": D("100.00"), "discount": None, "vat_discount": D("0"), "disability_discount": D("0"),
         "billed": False}])
    sales = spark.createDataFrame([("B001000000000001", day("2024-03-01"), "2"),
                                   ("B001000000000002", day("2024-03-02"), "2")],
                                  "sale_no string, txn_date date, status string")
    charges = R.unbilled_charges(inv, sales, "2024-01-01", "2024-12-31")
    assert {r.invoice_no: r.net for r in charges.collect()} == {"I1": D("465.00"), "I2": None}
    advances, rejects = R.charges_to_advances(charges, "25", "2025-01-01")
    assert [(r.advance_no, r.amount) for r in advances.collect()] == [("B00125000001", D("465.00"))]
    assert [r.invoice_no for r in rejects.collect()] == ["I2"]


def test_upsert_first_row_inserts_last_row_updates(spark):
    target = spark.createDataFrame([("K", "Known", D("1.00"))], "partner_id string, name string, "
                                                               "service_charge decimal(18,2)")
    feed = spark.createDataFrame(
        [("N", "A", D("5.00"), 1), ("N", "B", D("7.00"), 2), ("K", "Renamed", None, 3)],
        "partner_id string, name string, service_charge decimal(18,2), pos int")
    got = {r.partner_id: (r.name, r.service_charge, r.action) for r in
           R.keyed_upsert(target, feed, "partner_id", ["pos"], ["name"], ["service_charge"]).collect()}
    assert got == {"N": ("A", D("7.00"), "inserted"), "K": ("Known", None, "updated")}


def shift(terminal, d, closed_at, **measures):
    row = {"terminal_id": terminal, "business_date": day(d), "cashier": "C1", "status": "2",
           "closed_at": dt.datetime.fromisoformat(closed_at) if closed_at else None}
    row.update(measures)
    return row


def test_previous_accumulated_takes_latest_closing(spark, schemas):
    shifts = frame(spark, schemas, "shift_summary", [
        shift("T1", "2024-07-01", "2024-07-05 10:00:00", accumulated_sales=D("100")),
        shift("T1", "2024-07-02", "2024-07-02 22:00:00", accumulated_sales=D("250")),
        shift("T1", "2024-07-03", "2024-07-03 22:00:00", accumulated_sales=D("300"))])
    got = {r.business_date.day: r.previous_accumulated for r in Z.previous_accumulated_sales(shifts).collect()}
    assert got == {1: D("0.00"), 2: D("100.00"), 3: D("100.00")}


def test_end_of_day_counter_counts_later_closed_days(spark, schemas):
    shifts = frame(spark, schemas, "shift_summary", [shift("T1", f"2024-07-0{d}", "2024-07-09 00:00:00")
                                                     for d in (1, 2, 4)])
    terminal = frame(spark, schemas, "terminal", [{"terminal_id": "T1", "terminal_no": 1, "eod_counter": 50,
                                                   "branch_code": "B001", "tenant_id": "10001234"}])
    got = {r.business_date.day: r.counter for r in Z.end_of_day_counters(shifts, terminal).collect()}
    assert got == {1: 48, 2: 49, 4: 50}


def test_z_reading_fields_lines_and_file_name(spark, schemas):
    zero = {m: D("0") for m in Z.MONEY_MEASURES}
    zero.update({c: 0 for c in Z.COUNT_MEASURES})
    day3 = dict(zero, sales=D("1120"), discount=D("50"), disability_discount=D("20"), vat_discount=D("12"),
                returns=D("30"), non_vat_sales=D("80"), card=D("560"), accumulated_sales=D("6038"))
    shifts = frame(spark, schemas, "shift_summary", [
        shift("T1", "2024-07-02", "2024-07-02 22:00:00", **dict(zero, accumulated_sales=D("5000"))),
        shift("T1", "2024-07-03", "2024-07-03 22:00:00", **day3)])
    terminal = frame(spark, schemas, "terminal", [{"terminal_id": "T1", "terminal_no": 1, "eod_counter": 7,
                                                   "branch_code": "B001", "tenant_id": "10001234"}])
    readings = Z.z_reading(shifts, terminal, "2024-07-03", "2024-07-03")
    r = readings.first()
    assert (r.gross, r.vat, r.accumulated, r.card_vat, r.exempt) == (
        D("1220.00"), D("108.00"), D("6038.00"), D("60.00"), D("64.00"))
    lines, rejects = Z.z_reading_lines(readings)
    text = {x.field_no: x.line for x in lines.collect()}
    assert len(text) == 30 and rejects.count() == 0
    assert text[3] == "030000000001220.00" and text[18] == "1800000007/03/2024"
    f = Z.z_reading_files(readings).first()
    assert f.file_name == "12340703.011"
    assert f.content.split("\n")[:-1] == [text[i] for i in range(1, 31)] and f.content.endswith("\n")


def test_negative_and_overlong_values_in_lines(spark, schemas):
    readings = spark.createDataFrame(
        [("1", "T1", 1, day("2024-07-03"), D("-5.00")), ("1", "T2", 1, day("2024-07-03"), D("12345678901234.00"))],
        "tenant_id string, terminal_id string, terminal_no bigint, business_date date, gross decimal(18,2)")
    for c in ["vat", "void_amount", "discount", "returns", "disability_discount", "service_charge",
              "previous_accumulated", "accumulated", "card", "card_vat", "exempt", "reprint_amount"]:
        readings = readings.withColumn(c, F.lit(0).cast("decimal(18,2)"))
    for c in ["void_count", "discount_count", "return_count", "disability_count", "previous_counter", "counter",
              "reprint_count"]:
        readings = readings.withColumn(c, F.lit(0).cast("bigint"))
    lines, rejects = Z.z_reading_lines(readings)
    assert {x.line for x in lines.filter("field_no = 3").collect()} == {"0300000000000-5.00"}
    assert [x.terminal_id for x in rejects.collect()] == ["T2"]
    with pytest.raises(ValueError):
        Z.z_reading_backfill(readings, readings, "2024-07-04", "2024-07-03")


def test_cashiers_are_compared_with_their_colleagues(spark):
    from storeledger.operators.register import cashier_exceptions

    # Made-up shifts: all cashiers give the same share of discounts, and the last one voids far more than the others.
    rows = [("T1", f"c{i}", "2", 200, 20, 90 if i == 9 else 1) for i in range(10)] + [("T1", "c9", "1", 1, 0, 999), ("T2", "idle", "2", 0, 5, 5)]
    shifts = spark.createDataFrame(rows, "terminal_id string, cashier string, status string, sales int, discount int, void_amount int")
    shifts = shifts.selectExpr("*", "date'2024-05-06' business_date", "null returns", "null cancelled_amount", "null reprint_amount")
    terminals = spark.createDataFrame([("T1", "B001")], "terminal_id string, branch_code string")
    found = cashier_exceptions(shifts, terminals).collect()
    assert len(found) == 50 and all(r.score == 0 for r in found if r.measure != "void")
    assert [(r.cashier, r.measure) for r in found if r.flagged] == [("c9", "void")]
