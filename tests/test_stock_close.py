"""Runs that continue from each other: the nightly stock close and the sales capture over a shared history."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeledger.operators.ledger import KEY
from storeledger.plans import consumption, ledger, transfers
from storeledger.plans.stock_close import nightly_stock_close
from storeledger.sources.snapshots import Changes, latest_layers, latest_version, write_snapshot
from storeledger.sources.tables import Tables, read_table
from tests.conftest import data_root
from tests.test_published_runs import published

SMALL = os.path.join(data_root(), "sf0.001")


def with_half_of_the_sales(spark, folder):
    """A history in which only every other sale has arrived, and the sales that are still to come."""
    sale = read_table(spark, SMALL, "sale").distinct()
    early = F.crc32(F.col("sale_no").cast("binary")) % 2 == 0
    write_snapshot({"sale": sale.where(early)}, folder, "intake")
    return sale.where(~early)


def arrive(spark, folder, sales):
    write_snapshot({"sale": Changes(sales, latest_layers(spark, folder, "sale"))}, folder, "intake")


def check_ledger(stock_ledger, rows):
    assert stock_ledger.count() == stock_ledger.select(*KEY, "ledger_no").distinct().count() == rows


def test_nightly_runs_continue_from_each_other(spark, scratch_dir):
    late = with_half_of_the_sales(spark, scratch_dir)
    before = read_table(spark, SMALL, "stock_ledger").count()
    first = nightly_stock_close(spark, SMALL, scratch_dir).collect()
    now = Tables(spark, SMALL, scratch_dir)
    after_first = now.stock_ledger.count()
    assert first and after_first > before
    assert now.transfer.where("status in ('0', '1')").count() == 0
    assert now.transfer.count() == read_table(spark, SMALL, "transfer").count()
    stock = {(r.branch_code, r.item_id): r for r in now.branch_stock.collect()}
    assert len(stock) == now.branch_stock.count()
    for r in first:
        assert r.closing == r.opening + r.received - r.sold - r.used == stock[r.branch_code, r.item_id].on_hand

    assert nightly_stock_close(spark, SMALL, scratch_dir).count() == 0  # nothing new
    arrive(spark, scratch_dir, late)
    second = {(r.branch_code, r.item_id): r for r in nightly_stock_close(spark, SMALL, scratch_dir).collect()}
    assert second and all(r.received == 0 for r in second.values())
    closed = {(r.branch_code, r.item_id): r.closing for r in first}
    assert all(r.opening == closed[key] for key, r in second.items() if key in closed)
    now = Tables(spark, SMALL, scratch_dir)
    assert now.sale.count() == read_table(spark, SMALL, "sale").select("sale_no").distinct().count()
    assert now.sale.where("captured = false and status <> '3'").count() == 0
    check_ledger(now.stock_ledger, now.stock_ledger.count())
    last = now.stock_ledger.groupBy(*KEY).agg(F.max_by("on_hand", "ledger_no").alias("balance"))
    assert now.branch_stock.join(last, KEY).join(spark.createDataFrame(list(second), KEY), KEY).where("on_hand <> balance").count() == 0
    # Both halves together post what one run over all sales posts.
    whole = {(r.branch_code, r.item_id): r.closing for r in nightly_stock_close(spark, SMALL).collect()}
    assert whole == closed | {key: r.closing for key, r in second.items()}
    numbers = latest_version(spark, scratch_dir, "adjustment")
    assert numbers.count() == numbers.select("adjustment_no").distinct().count() == numbers.select("sale_no").distinct().count() > 0


def test_captures_continue_numbers_and_keep_ledger_rows(spark, scratch_dir):
    late = with_half_of_the_sales(spark, scratch_dir)
    before = read_table(spark, SMALL, "stock_ledger").count()
    consumption.sales_consumption_capture(spark, SMALL, scratch_dir)
    arrive(spark, scratch_dir, late)
    consumption.sales_consumption_capture(spark, SMALL, scratch_dir)
    now = Tables(spark, SMALL, scratch_dir)
    lines, numbers = now.adjustment_line, now.adjustment
    assert numbers.count() == numbers.select("adjustment_no").distinct().count() > 0
    direct = consumption.movement_posting(spark, SMALL).count()
    used = lines.join(numbers.where("branch_code is not null"), "adjustment_no").count()
    check_ledger(now.stock_ledger, before + direct + used)
    assert consumption.sales_consumption_capture(spark, SMALL, scratch_dir).count() == 0


def test_numbers_continue_where_only_the_ledger_was_kept(spark, scratch_dir):
    late = with_half_of_the_sales(spark, scratch_dir)
    consumption.sales_consumption_capture(spark, SMALL, scratch_dir)
    first = Tables(spark, SMALL, scratch_dir)
    kept = os.path.join(scratch_dir, "kept")
    write_snapshot({"sale": late, "stock_ledger": first.stock_ledger}, kept, "copy")
    consumption.sales_consumption_capture(spark, SMALL, kept)
    again = Tables(spark, SMALL, kept)
    assert again.adjustment.count() > 0 and again.adjustment.join(first.adjustment, "adjustment_no").count() == 0


def test_runs_write_only_what_they_change(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("storeledger.sources.snapshots.MOST_LAYERS", 3)
    write_snapshot({"t": spark.range(100).withColumn("v", F.lit(0))}, scratch_dir, "first")
    for run in range(1, 5):
        layers = latest_layers(spark, scratch_dir, "t")
        added = Changes(spark.range(100 + run, 101 + run).withColumn("v", F.lit(run)), layers)
        snap = write_snapshot({"t": added}, scratch_dir, "add")
        assert spark.read.parquet(os.path.join(scratch_dir, snap, "t")).count() == 1
        assert latest_version(spark, scratch_dir, "t").count() == 100 + run
    assert len(latest_layers(spark, scratch_dir, "t")) <= 3
    changed = spark.range(5).withColumn("v", F.lit(9))
    write_snapshot({"t": Changes(changed, latest_layers(spark, scratch_dir, "t"), ("id",))}, scratch_dir, "change")
    table = latest_version(spark, scratch_dir, "t")
    assert (table.count(), table.where("v = 9").count()) == (104, 5)


def test_posted_transfers_add_to_the_stock_of_every_destination(spark):
    posted = transfers.transfer_posting(spark, SMALL).where("new_status = '2' and destination is not null").select("transfer_no", "destination")
    lines = read_table(spark, SMALL, "transfer_line").join(posted, "transfer_no")
    moved = {(r.destination, r.item_id): r.q for r in lines.groupBy("destination", "item_id").agg(F.sum("quantity").alias("q")).collect()}
    old, new = ({(r.branch_code, r.item_id): r.on_hand for r in table.collect()}
                for table in (read_table(spark, SMALL, "branch_stock"), published(spark, "transfer_posting", "branch_stock")))
    assert set(new) == set(old) | set(moved) and set(moved) - set(old)
    assert all(new[key] == old.get(key, 0) + moved.get(key, 0) for key in new)


def test_recalculation_writes_ledger_balances(spark):
    for query in (ledger.on_hand_recalculation, ledger.on_hand_realignment):
        keys = query(spark, SMALL).select(*KEY)
        written = published(spark, query.__name__, "stock_ledger")
        assert written.count() == read_table(spark, SMALL, "stock_ledger").count()
        want = {(r.branch_code, r.item_id, r.ledger_no): r.on_hand for r in ledger.ledger_running_balances(spark, SMALL).join(keys, KEY).collect()}
        got = {(r.branch_code, r.item_id, r.ledger_no): r.on_hand for r in written.collect()}
        assert want and all(got[key] == balance for key, balance in want.items())


def test_recosted_lines_carry_the_run_time(spark):
    recosted = {(r.transfer_no, r.entry_no) for r in transfers.transfer_recosting(spark, SMALL).where("recosted").collect()}
    written = published(spark, "transfer_recosting", "transfer_line").where(F.col("modified_at") == F.lit(consumption.RUN_TIME).cast("timestamp_ntz"))
    assert recosted and {(r.transfer_no, r.entry_no) for r in written.collect()} == recosted
