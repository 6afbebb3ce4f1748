"""Analytics queries: exact ones against SQL, the estimate against exact counts, the forecast against its
quality bar on held-out days."""

from __future__ import annotations

import os

import pytest

from storeledger.plans import analytics as PA
from tests.conftest import data_root
from tests.helpers import assert_same, duck

EXACT_DISTINCT_SQL = """
WITH s AS (SELECT DISTINCT sale_no, txn_date FROM sale WHERE status = '2'),
l AS (SELECT DISTINCT * FROM sale_line WHERE sign = '+' AND item_id IS NOT NULL AND item_id <> '')
SELECT substr(s.sale_no, 1, 4) AS branch_code, s.txn_date, count(DISTINCT l.item_id) AS n
FROM l JOIN s ON s.sale_no = l.sale_no GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_selling_items(spark, folder):
    path = os.path.join(data_root(), folder)
    assert assert_same(PA.top_selling_items(spark, path), duck(path), PA.TOP_SELLING_ITEMS_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_multi_level_bom(spark, folder):
    path = os.path.join(data_root(), folder)
    assert assert_same(PA.multi_level_bom_explosion(spark, path), duck(path), PA.MULTI_LEVEL_BOM_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_items_estimate_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {(b, d): n for b, d, n in duck(path).execute(EXACT_DISTINCT_SQL).fetchall()}
    got = {(r.branch_code, r.txn_date): r.distinct_items for r in PA.distinct_items_estimate(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_forecast_beats_mean_baseline(spark):
    path = os.path.join(data_root(), "sf0.01")
    con = duck(path)
    actual = {}
    for b, i, d, q in con.execute("""
        WITH s AS (SELECT DISTINCT sale_no, txn_date FROM sale WHERE status = '2'),
        l AS (SELECT DISTINCT * FROM sale_line WHERE sign = '+' AND item_id IS NOT NULL AND item_id <> '')
        SELECT substr(s.sale_no, 1, 4), l.item_id, s.txn_date, sum(l.quantity)::DOUBLE
        FROM l JOIN s ON s.sale_no = l.sale_no GROUP BY 1, 2, 3""").fetchall():
        actual[(b, i, d)] = q
    import datetime as dt
    train_end = dt.date(2024, 12, 3)
    baseline = {}
    for (b, i, d), q in actual.items():
        if d <= train_end:
            baseline[(b, i)] = baseline.get((b, i), 0.0) + q / 703
    rows = PA.daily_demand_forecast(spark, path).collect()
    assert {(r.branch_code, r.item_id) for r in rows} == set(baseline)
    assert len(rows) == 28 * len(baseline)
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    sse = sum((r.forecast - actual.get((r.branch_code, r.item_id, r.txn_date), 0.0)) ** 2 for r in rows)
    base = sum((baseline[(r.branch_code, r.item_id)] - actual.get((r.branch_code, r.item_id, r.txn_date), 0.0)) ** 2
               for r in rows)
    assert sse <= 1.05 * base
