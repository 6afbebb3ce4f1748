"""A capture run writes one committed snapshot, and a second run over it captures nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeledger.operators.capture import capture_sales, write_capture
from storeledger.plans import consumption as PC
from storeledger.sources.snapshots import latest_snapshot, read_snapshot_table
from storeledger.sources.tables import Tables
from tests.conftest import data_root
from tests.helpers import spark_rows


def test_capture_then_rerun_finds_nothing(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    t = Tables(spark, folder)
    run = capture_sales(t.sale, t.sale_line, t.item, t.item_component, t.branch, t.stock_ledger,
                        "2025-01-01 00:00:00", "25")
    assert spark_rows(run.consumption) == spark_rows(PC.sales_consumption_capture(spark, folder))
    root = os.path.join(scratch_dir, "snapshots")
    snap = write_capture(run, t.stock_ledger, root)
    assert latest_snapshot(spark, root) == snap
    sale2 = read_snapshot_table(spark, root, snap, "sale")
    ledger2 = read_snapshot_table(spark, root, snap, "stock_ledger")
    assert ledger2.count() == t.stock_ledger.count() + run.ledger_rows.count()
    assert ledger2.select("branch_code", "item_id", "ledger_no").distinct().count() == ledger2.count()
    lines = read_snapshot_table(spark, root, snap, "adjustment_line")
    assert lines.count() == PC.bom_adjustment_documents(spark, folder).count()
    again = capture_sales(sale2, t.sale_line, t.item, t.item_component, t.branch, ledger2,
                          "2025-01-02 00:00:00", "25")
    assert again.consumption.count() == 0
    assert again.ledger_rows.count() == 0
    flagged = sale2.filter(F.col("captured_at") == F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    assert flagged.count() == PC.uncaptured_sales(spark, folder).count()
