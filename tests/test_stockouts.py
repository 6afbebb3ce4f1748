"""Stock-outs and the sales they lose, over made-up ledger rows whose result is worked out by hand."""

from __future__ import annotations

from datetime import date

from storeledger.operators.stockouts import stockout_losses

STOCK = "branch_code string, item_id string, begin_date date, begin_qty int"
LEDGER = "branch_code string, item_id string, ledger_no long, txn_date date, source_code string, qty_in int, qty_out int"
ITEM = "item_id string, selling_price int"


def _losses(spark, stock, ledger, items=()):
    tables = (spark.createDataFrame(list(rows), schema) for rows, schema in ((stock, STOCK), (ledger, LEDGER), (items, ITEM)))
    rows = stockout_losses(*tables, as_of="2024-03-31").collect()
    return sorted(tuple(r) for r in rows)


def test_days_without_stock_form_one_run_until_goods_arrive(spark):
    ledger = [
        ("B1", "a", 1, date(2024, 2, 1), " sold ", None, 7),  # before the beginning date: sold, but not counted
        ("B1", "a", 2, date(2024, 2, 10), "SOLD", None, 10),  # 10 - 10: empty from here
        ("B1", "a", 3, date(2024, 2, 15), "SOLD", None, 2),  # still empty, the same run
        ("B1", "a", 4, date(2024, 2, 20), "PCRC", 5, None),  # 3 left
        ("B1", "a", 5, date(2024, 3, 1), "SOLD", None, 9),  # emptied and filled again on one day: no run
        ("B1", "a", 6, date(2024, 3, 1), "PCRC", 7, None),
        ("B1", "a", 7, date(2024, 3, 30), "MOVE", None, 1),  # empty until the end
        ("B1", "a", 8, date(2024, 4, 2), "PCRC", 50, None),  # after the last day
    ]
    assert _losses(spark, [("B1", "a", date(2024, 2, 5), 10)], ledger, [("a", 3)]) == [
        ("B1", "a", date(2024, 2, 10), date(2024, 2, 19), 10, False, 10 * 7 / 28, 10 * 7 / 28 * 3),
        ("B1", "a", date(2024, 3, 30), date(2024, 3, 31), 2, True, 0.0, 0.0),  # the last sale was 29 days before
    ]


def test_undated_rows_unknown_items_and_keys_without_stock_rows(spark):
    ledger = [
        ("B1", "x", 1, None, "SOLD", None, 4),  # no date: counts from the start and is no sale of any day
        ("B1", "x", 2, date(2024, 3, 30), "PCRC", 3, None),
        ("B2", "x", 1, date(2024, 3, 1), "SOLD", None, 4),  # the branch has no stock row for it
    ]
    assert _losses(spark, [("B1", "x", None, None), ("B3", "x", None, 0)], ledger) == [
        ("B1", "x", date(2024, 3, 30), date(2024, 3, 31), 2, True, 0.0, None)]
    assert _losses(spark, [], []) == []
