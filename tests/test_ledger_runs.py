"""Reversal, cutover and costing: what they write, what a second run does, and unit-by-unit costing."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from storeledger.operators.costing import cost_of_sales
from storeledger.operators.ledger import KEY
from storeledger.plans.ledger import stock_ledger_cutover
from storeledger.plans.stock_close import cancelled_sale_reversal
from storeledger.sources.snapshots import write_snapshot
from storeledger.sources.tables import Tables, read_table
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def test_cancelled_sales_give_their_stock_back_once(spark, scratch_dir):
    sale = read_table(spark, SMALL, "sale").distinct()
    # Made up for the test: every third captured sale is cancelled afterwards.
    late = F.col("captured") & (F.crc32(F.col("sale_no").cast("binary")) % 3 == 0)
    write_snapshot({"sale": sale.withColumn("status", F.when(late, "3").otherwise(F.col("status")))}, scratch_dir, "intake")
    before = Tables(spark, SMALL, scratch_dir)
    other = before.sale.where("not (captured and status = '3')").count()
    returned = {(r.branch_code, r.item_id): r for r in cancelled_sale_reversal(spark, SMALL, scratch_dir).collect()}
    now = Tables(spark, SMALL, scratch_dir)
    assert returned and now.sale.where("captured and status = '3'").count() == 0 and now.sale.count() == sale.count()
    assert now.sale.where("captured or status <> '3' or status is null").count() <= other
    stock = {(r.branch_code, r.item_id): r.on_hand for r in now.branch_stock.collect()}
    last = {(r.branch_code, r.item_id): r.last for r in now.stock_ledger.groupBy(*KEY).agg(F.max_by("on_hand", "ledger_no").alias("last")).collect()}
    assert all(r.closing == r.opening + r.returned == stock[key] == last[key] for key, r in returned.items())
    assert now.stock_ledger.count() == now.stock_ledger.select(*KEY, "ledger_no").distinct().count()
    assert cancelled_sale_reversal(spark, SMALL, scratch_dir).count() == 0


def test_a_second_cutover_moves_nothing(spark, scratch_dir):
    first = stock_ledger_cutover(spark, SMALL, scratch_dir).collect()
    then = Tables(spark, SMALL, scratch_dir)
    tables = {name: collections.Counter(map(tuple, getattr(then, name).collect())) for name in ("branch_stock", "stock_ledger", "stock_ledger_history")}
    assert sum(r.archived for r in first) == tables["stock_ledger_history"].total() > 0
    assert tables["stock_ledger"].total() + tables["stock_ledger_history"].total() == read_table(spark, SMALL, "stock_ledger").count()
    second = stock_ledger_cutover(spark, SMALL, scratch_dir).collect()
    assert all(r.archived == 0 and r.old_on_hand == r.new_on_hand for r in second)
    now = Tables(spark, SMALL, scratch_dir)
    assert tables == {name: collections.Counter(map(tuple, getattr(now, name).collect())) for name in tables}


def test_cost_equals_taking_single_units_from_a_queue(spark, monkeypatch):
    monkeypatch.setattr("storeledger.operators.costing.SECTION_ROWS", 7)
    draw, rows, want = random.Random(5), [], {}
    for item in ("busy", "short"):
        brought, taken = [], []
        for n in range(200 if item == "busy" else 9):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=n // 3)
            qty_in, qty_out = (draw.randint(0, 5), 0) if draw.random() < 0.5 else (0, draw.randint(0, 5))
            price, expires, code = draw.choice([None, 1, 2, 3]), draw.choice([None, day]), draw.choice([" Sold", "ADJS"])
            rows.append(("N001", item, n, day, code, qty_in, qty_out, price, expires))
            brought += [(price, expires)] * qty_in
            taken += [(day, code)] * qty_out
        for i, (day, code) in enumerate(taken):
            price, expires = brought[i] if i < len(brought) else (None, None)
            if code == " Sold":
                sums = want.setdefault((item, day.replace(day=1)), [0, 0, 0, 0])
                for at, part in enumerate((1, price is None, price or 0, expires is not None and expires < day)):
                    sums[at] += part
    ledger = spark.createDataFrame(rows, "branch_code string, item_id string, ledger_no long, txn_date date, source_code string, qty_in int, qty_out int, "
                                         "purchase_price int, expires_on date")
    ledger = ledger.withColumns({c: F.col(c).cast(f"decimal(18,{n})") for c, n in (("qty_in", 4), ("qty_out", 4), ("purchase_price", 2))})
    found = {(r.item_id, r.month): [r.sold, r.uncosted, r.cost, r.expired] for r in cost_of_sales(ledger).collect()}
    assert found == want
