"""Allocating stock to deliveries and needs to warehouses, and matching item descriptions, against plain loops over made-up rows."""

from __future__ import annotations

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.operators.ledger import stock_layers
from storeledger.operators.replenishment import allocate
from storeledger.operators.similar_items import suggest_items
from storeledger.plans import transfers
from storeledger.sources.tables import read_table
from tests.conftest import data_root
from tests.test_published_runs import published


def test_stock_is_allocated_to_the_latest_deliveries(spark):
    draw = random.Random(1)
    held = {("B001", f"i{i}"): Decimal(draw.randint(-5, 60)) for i in range(40)}
    rows = [(b, i, n, draw.randint(0, 5), Decimal(draw.randint(0, 9))) for b, i in held for n in range(draw.randint(0, 25))]
    stock = spark.createDataFrame([(b, i, q) for (b, i), q in held.items()], "branch_code string, item_id string, on_hand decimal(18,4)")
    ledger = spark.createDataFrame(rows, "branch_code string, item_id string, ledger_no long, day int, qty_in decimal(18,4)")
    ledger = ledger.withColumn("txn_date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")))
    want = {}
    for b, i, n, _, quantity in sorted(rows, key=lambda r: (r[3], r[2]), reverse=True):
        taken = min(quantity, held[b, i])
        if taken > 0:
            want[b, i, n] = taken
            held[b, i] -= taken
    assert {(r.branch_code, r.item_id, r.ledger_no): r.quantity for r in stock_layers(stock, ledger).collect()} == want


def test_needs_are_served_in_order(spark):
    draw = random.Random(2)
    needs = {(f"B{b:03}", f"i{i}"): Decimal(draw.randint(1, 20)) for i in range(30) for b in range(draw.randint(0, 6))}
    offers = {(f"W{w:03}", f"i{i}"): Decimal(draw.randint(1, 30)) for i in range(30) for w in range(draw.randint(0, 4))}
    schema = "branch_code string, item_id string, {} decimal(28,4)"
    found = allocate(spark.createDataFrame([(*k, q) for k, q in needs.items()], schema.format("need")),
                     spark.createDataFrame([(*k, q) for k, q in offers.items()], schema.format("offer")))
    left, want = dict(offers), {}
    for (store, item), need in sorted(needs.items(), key=lambda n: (-n[1], n[0])):
        rest = need
        for house, offered in sorted(left):
            taken = min(rest, left[house, offered]) if offered == item else 0
            if taken:
                want[house, store, item] = (taken, need)
                left[house, item] -= taken
                rest -= taken
        if rest:
            want[None, store, item] = (rest, need)
    assert {(r.origin, r.destination, r.item_id): (r.quantity, r.need) for r in found.collect()} == want


def test_replenishment_writes_transfers_and_a_purchase_list(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = transfers.store_replenishment(spark, folder).collect()
    new = published(spark, "store_replenishment", "transfer").join(read_table(spark, folder, "transfer"), "transfer_no", "left_anti")
    lines = published(spark, "store_replenishment", "transfer_line").join(new.select("transfer_no", "branch_code", "destination"), "transfer_no").collect()
    sent = {(r.origin, r.destination, r.item_id): r.quantity for r in rows if r.origin}
    assert {(r.branch_code, r.destination, r.item_id): r.quantity for r in lines} == sent
    assert new.count() == len({(r.origin, r.destination) for r in rows if r.origin}) == len({r.transfer_no for r in lines})
    assert len({(r.transfer_no, r.entry_no) for r in lines}) == len(lines)
    assert published(spark, "store_replenishment", "purchase_list").count() == len(rows) - len(sent) > 0


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = ["Beef", "rice", "BOWL", "é", "large", "spicy", "egg", "soup", "set", "(2)"]

    def items(prefix, n):
        return [(f"{prefix}{i:03}", draw.choice([" ", "  ", "\t"]).join(draw.choices(words, k=draw.randint(0, 6))) + " ", Decimal(draw.randint(1, 9))) for i in range(n)]

    temporary, canonical = items("T", 150), items("P", 200)
    schema = "item_id string, description string, selling_price decimal(18,2)"
    found = suggest_items(spark.createDataFrame(temporary, schema), spark.createDataFrame(canonical, schema)).collect()
    want = {}
    for item, text, price in temporary:
        own, options = set(text.lower().split()), []
        for other, description, cost in canonical:
            both = set(description.lower().split())
            if own and both and len(own & both) / len(own | both) >= 0.75:
                options.append((-len(own & both) / len(own | both), abs(price - cost), other))
        want[item] = (min(options)[2], -min(options)[0]) if options else (None, None)
    assert {r.item_id: (r.suggested_id, r.similarity) for r in found} == want
