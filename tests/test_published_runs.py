"""Runs that change tables: what they publish is read back; and results that must not depend on size or storage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeledger.functions.windows import global_row_number
from storeledger.operators.analytics import multi_level_bom
from storeledger.operators.register import z_reading_files
from storeledger.plans import catalog, consumption, ledger, receivables, register, streams, transfers
from storeledger.session import shared_folder
from storeledger.sources.snapshots import latest_version, write_snapshot
from storeledger.sources.tables import read_table
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def published(spark, job, table):
    """``table`` as written by the latest run of ``job``."""
    return latest_version(spark, os.path.join(shared_folder(spark), "runs", f"{job}-*"), table)


def test_capture_flags_every_selected_sale(spark, scratch_dir):
    posted = consumption.sales_consumption_capture(spark, SMALL)
    sale = published(spark, "sales_capture", "sale")
    assert posted.count() > 0
    assert sale.where("captured = false and status <> '3'").count() == 0
    before, after = read_table(spark, SMALL, "stock_ledger").count(), published(spark, "sales_capture", "stock_ledger").count()
    assert after > before
    assert published(spark, "sales_capture", "adjustment").count() > 0


def test_archiving_keeps_every_ledger_row(spark):
    moved = ledger.ledger_archiving(spark, SMALL).count()
    live, history = (published(spark, "ledger_archiving", t).count() for t in ("stock_ledger", "stock_ledger_history"))
    assert history == moved > 0
    assert live + history == read_table(spark, SMALL, "stock_ledger").count()


def test_recalculation_writes_the_new_balance(spark):
    new = {(r.branch_code, r.item_id): r.new_on_hand for r in ledger.on_hand_recalculation(spark, SMALL).collect()}
    stock = published(spark, "on_hand_recalculation", "branch_stock").collect()
    assert len(stock) == read_table(spark, SMALL, "branch_stock").count()
    assert all(r.on_hand == new[r.branch_code, r.item_id] for r in stock if r.item_id)


def test_billing_marks_exactly_the_billed_invoices(spark):
    billed = {r.source_no for r in receivables.charge_invoices_to_advances(spark, SMALL).collect()}
    old = {r.invoice_no for r in read_table(spark, SMALL, "charge_invoice").where("billed").collect()}
    new = {r.invoice_no for r in published(spark, "charge_billing", "charge_invoice").where("billed").collect()}
    assert billed and new == old | billed


def test_posted_transfers_are_posted_once(spark):
    posted = transfers.transfer_posting(spark, SMALL).collect()
    status = {r.transfer_no: r.status for r in published(spark, "transfer_posting", "transfer").collect()}
    assert posted and all(status[r.transfer_no] == r.new_status for r in posted)
    assert not any(s in ("0", "1") for s in status.values())


def test_quarantine_moves_ids_in_all_tables(spark):
    moves = catalog.temp_id_quarantine(spark, SMALL).collect()
    moved = {r.item_id for r in moves if r.status == "ok" and r.new_id != r.item_id}
    item = published(spark, "temp_id_quarantine", "item")
    assert moved and item.select("item_id").distinct().count() == item.count() == read_table(spark, SMALL, "item").count()
    for table in ("item", "sale_line", "branch_stock"):
        rows = published(spark, "temp_id_quarantine", table)
        assert rows.count() == read_table(spark, SMALL, table).count()
        assert rows.where(F.col("item_id").isin(*moved)).count() == 0
    rejected = {r.item_id for r in published(spark, "temp_id_quarantine", "rejects").collect()}
    assert rejected == {r.item_id for r in moves if r.status == "collision"}


def test_repointed_rows_match_their_counts(spark):
    changed = catalog.cascade_rekey(spark, SMALL).where("table_name = 'branch_stock'").collect()
    stock = published(spark, "cascade_rekey", "branch_stock")
    for r in changed:
        assert stock.where(F.col("item_id") == r.item_id).count() == 0
        assert stock.where(F.col("item_id") == r.new_id).count() >= r.rows


def test_exported_items_become_inactive(spark):
    exported = {r.item_id for r in catalog.temp_item_export(spark, SMALL).collect()}
    inactive = {r.item_id for r in published(spark, "temp_item_export", "item").where("not active").collect()}
    books = published(spark, "temp_item_export", "manifest").collect()
    assert exported and exported <= inactive
    assert sum(b.rows for b in books) == len(exported) and all(os.path.isfile(b.path) for b in books)


def test_draft_transfers_get_new_numbers(spark):
    lines = transfers.transfer_all_stock(spark, SMALL)
    old = read_table(spark, SMALL, "transfer")
    new = published(spark, "transfer_all_stock", "transfer").join(old, "transfer_no", "left_anti")
    assert new.count() == lines.select("origin").distinct().count() > 0
    added = published(spark, "transfer_all_stock", "transfer_line").join(new, "transfer_no", "left_semi")
    assert added.count() == lines.count()


def test_recipe_adjustments_are_numbered(spark):
    lines = consumption.bom_adjustment_documents(spark, SMALL)
    headers = published(spark, "recipe_adjustments", "adjustment")
    assert headers.select("adjustment_no").distinct().count() == lines.select("sale_no").distinct().count() > 0
    assert published(spark, "recipe_adjustments", "adjustment_line").count() == lines.count()


def test_report_files_are_written(spark):
    files = {(r.terminal_id, str(r.business_date)): r.content for r in register.z_reading_report_files(spark, SMALL).collect()}
    written = published(spark, "z_reading_files", "manifest").collect()
    assert files and len({r.path for r in written}) == len(files)
    for r in written:
        with open(r.path, encoding="utf-8") as fh:
            assert fh.read() == files[r.terminal_id, r.business_date]


def test_latest_version_of_a_table(spark, scratch_dir):
    assert latest_version(spark, scratch_dir, "a") is None
    for run, tables in (("1", {"a": 1, "b": 1}), ("2", {"a": 2}), ("3", {"b": 3})):
        write_snapshot({name: spark.range(n) for name, n in tables.items()}, os.path.join(scratch_dir, run), "job")
    assert latest_version(spark, f"{scratch_dir}/*", "a").count() == 2
    assert latest_version(spark, f"{scratch_dir}/*", "b").count() == 3
    assert latest_version(spark, f"{scratch_dir}/*", "c") is None


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    read_table(spark, SMALL, "sale").repartition(3).write.parquet(os.path.join(scratch_dir, "sale.parquet"))
    whole = streams.stream_sales_intake(spark, SMALL).count()
    assert streams.stream_sales_intake(spark, scratch_dir).count() == whole > 0


def test_row_numbers_are_complete_for_many_rows(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("x"), (F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("text"))
    numbered = global_row_number(rows, ["x"], partitions=16)
    found = numbered.agg(F.min("row_no"), F.max("row_no"), F.count_distinct("row_no"), F.max(F.length("text"))).first()
    assert tuple(found) == (1, 300_000, 300_000, 6)
    keyed = global_row_number(rows, ["x"], keys=["k"], partitions=16)
    for r in keyed.groupBy("k").agg(F.min("row_no").alias("a"), F.max("row_no").alias("b"), F.count_distinct("row_no").alias("n")).collect():
        assert (r.a, r.b, r.n) == (1, 100_000, 100_000)


def test_recipes_with_large_quantities(spark):
    item = spark.createDataFrame([("A", True), ("B", True)], "item_id string, has_bom boolean")
    parts = spark.sql("select * from values ('A', 'B', 2500000.0), ('B', 'C', 2.5) t(item_id, component_id, q)")
    parts = parts.withColumn("quantity", F.col("q").cast("decimal(18,4)"))
    found = {(r.item_id, r.leaf_id): r.quantity for r in multi_level_bom(item, parts).collect()}
    assert found == {("A", "C"): 6_250_000, ("B", "C"): pytest.approx(2.5)}


def test_terminal_numbers_are_never_cut(spark):
    reading = spark.sql("select 'T0001' tenant_id, date'2024-05-06' business_date, id terminal_id, id terminal_no from values (12), (123), (1) t(id)")
    for c in ("gross", "vat", "void_amount", "void_count", "discount", "discount_count", "returns", "return_count",
              "disability_discount", "disability_count", "service_charge", "previous_counter", "previous_accumulated", "counter",
              "accumulated", "card", "card_vat", "exempt", "reprint_amount", "reprint_count"):
        reading = reading.withColumn(c, F.lit(1))
    names = {r.terminal_id: r.file_name for r in z_reading_files(reading).collect()}
    assert names == {12: "00010506.121", 123: "00010506.1231", 1: "00010506.011"}
