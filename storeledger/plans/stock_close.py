"""The nightly stock close over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import consumption as C
from storeledger.operators import stock_close as S
from storeledger.operators.ledger import KEY, moved_stock, post_movements
from storeledger.operators.transfers import post_pending_transfers
from storeledger.plans.consumption import OPEN_SALE_TOTALS_SQL, RUN_TIME, numbered_adjustments
from storeledger.plans.publishing import as_rows_of, publish
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.snapshots import Changes, read_layers
from storeledger.sources.tables import Tables, distinct_rows


def nightly_stock_close(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Post pending transfers and uncaptured sales to the ledger and close every branch's stock: one row per branch and item that moved.

    Runs that share a ``history`` folder continue from each other: each reads every table as the last one left it and commits all
    its changes together, so a run that follows without new documents posts nothing.
    """
    t = Tables(spark, folder, history)
    ensure_checkpoint_dir(spark)
    transfers = post_pending_transfers(t.transfer, t.transfer_line).checkpoint()
    sales = distinct_rows(C.open_sales(t.sale), "sale").checkpoint()
    basis = C.consumption_basis(C.with_branch(sales.select("sale_no", "txn_date"), t.branch).drop("branch_name"), t.sale_line, t.item, t.item_component)
    basis.totals = basis.totals.checkpoint()
    used = basis.exploded.where("status = 'ok'").checkpoint()
    movements = S.sort_out(S.stock_movements(transfers, t.transfer_line, basis.totals, used).checkpoint(), t.branch)
    adjustments = t.written("adjustment")

    def tables(rows: DataFrame) -> dict[str, DataFrame | Changes]:
        lines = C.bom_adjustment_lines(used)
        headers = numbered_adjustments(C.bom_adjustment_headers(lines), read_layers(spark, adjustments) if adjustments else None)
        numbers = headers.select("sale_no", "adjustment_no")
        status = transfers.select("transfer_no", "new_status")
        now = F.lit(RUN_TIME).cast("timestamp_ntz")
        return {
            "transfer": Changes(t.transfer.join(status, "transfer_no").withColumn("status", F.col("new_status")).select(*t.transfer.columns),
                                t.layers("transfer"), ("transfer_no",)),
            "sale": Changes(sales.withColumns({"captured": F.lit(True), "captured_at": now}), t.layers("sale"), ("sale_no",)),
            "adjustment": Changes(headers, adjustments),
            "adjustment_line": Changes(lines.join(numbers, "sale_no").select(
                "adjustment_no", F.col("line_no").alias("entry_no"), "item_id", "credit_qty", "debit_qty"), t.written("adjustment_line")),
            "stock_ledger": Changes(as_rows_of(rows.withColumn("modified_at", now), t.stock_ledger), t.layers("stock_ledger")),
            "branch_stock": Changes(moved_stock(t.branch_stock, rows), t.layers("branch_stock"), tuple(KEY)),
            "rejected_movement": Changes(movements.rejected, t.written("rejected_movement")),
        }

    posted = publish(S.post_to_ledger(movements.accepted, t.stock_ledger), "nightly_stock_close", tables, history)
    return S.closing_balances(posted)


def cancelled_sale_reversal(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Give back what was captured for sales that were cancelled afterwards: one row per branch and item that gets stock back.

    Adjustments, ledger, stock and sales change together.  The sales no longer count as captured, so a run that follows in the same
    ``history`` folder returns nothing twice.
    """
    t = Tables(spark, folder, history)
    ensure_checkpoint_dir(spark)
    sales = distinct_rows(t.sale.where((F.col("status") == C.CANCELLED) & F.col("captured")), "sale").checkpoint()
    basis = C.consumption_basis(C.with_branch(sales.select("sale_no", "txn_date"), t.branch).drop("branch_name"), t.sale_line, t.item, t.item_component)
    basis.totals = basis.totals.checkpoint()
    used = basis.exploded.where("status = 'ok'").checkpoint()
    movements = S.sort_out(S.returned_movements(basis.totals, used, RUN_TIME[:10]), t.branch)
    adjustments = t.written("adjustment")

    def tables(rows: DataFrame) -> dict[str, DataFrame | Changes]:
        lines = C.bom_adjustment_lines(used).withColumns({
            "remark": F.concat("sale_no", F.lit(S.RETURN_MARK)), "txn_date": F.lit(RUN_TIME).cast("date"),
            "credit_qty": F.col("debit_qty"), "debit_qty": F.col("credit_qty")})
        headers = numbered_adjustments(C.bom_adjustment_headers(lines), read_layers(spark, adjustments) if adjustments else None)
        return {
            "sale": Changes(sales.withColumn("captured", F.lit(False)), t.layers("sale"), ("sale_no",)),
            "adjustment": Changes(headers, adjustments),
            "adjustment_line": Changes(lines.join(headers.select("sale_no", "adjustment_no"), "sale_no").select(
                "adjustment_no", F.col("line_no").alias("entry_no"), "item_id", "credit_qty", "debit_qty"), t.written("adjustment_line")),
            "stock_ledger": Changes(as_rows_of(rows.withColumn("modified_at", F.lit(RUN_TIME).cast("timestamp_ntz")), t.stock_ledger),
                                    t.layers("stock_ledger")),
            "branch_stock": Changes(moved_stock(t.branch_stock, rows), t.layers("branch_stock"), tuple(KEY)),
            "rejected_movement": Changes(movements.rejected.drop("sold_on"), t.written("rejected_movement")),
        }

    posted = post_movements(movements.accepted, t.stock_ledger, order=("sold_on", "source_no", "source_code"))
    return S.returned_balances(publish(posted, "cancelled_sale_reversal", tables, history))


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

STOCK_CLOSE_SQL = OPEN_SALE_TOTALS_SQL + """
, moves AS (
  SELECT tr.destination AS branch_code, tl.item_id, tr.transfer_no AS source_no, tl.quantity AS received, 0 AS sold, 0 AS used
  FROM transfer tr JOIN transfer_line tl ON tl.transfer_no = tr.transfer_no WHERE tr.status NOT IN ('2', '3', '4')
  UNION ALL
  SELECT substr(t.sale_no, 1, 4), t.item_id, t.sale_no, 0, t.quantity, 0 FROM t WHERE NOT t.has_bom
  UNION ALL
  SELECT substr(t.sale_no, 1, 4), c.component_id, t.sale_no, 0, 0, round(t.quantity * c.recipe_qty, 4)
  FROM t JOIN c ON c.item_id = t.item_id AND c.usable WHERE t.has_bom
),
fresh AS (
  SELECT * FROM moves m
  WHERE m.branch_code IN (SELECT branch_code FROM branch) AND m.item_id <> '' AND NOT EXISTS (
    SELECT 1 FROM stock_ledger sl WHERE sl.branch_code = m.branch_code AND sl.item_id = m.item_id AND sl.source_no = m.source_no)
),
last AS (SELECT branch_code, item_id, arg_max(on_hand, ledger_no) AS on_hand FROM stock_ledger GROUP BY 1, 2)
SELECT f.branch_code, f.item_id, coalesce(any_value(last.on_hand), 0) AS opening, sum(f.received) AS received, sum(f.sold) AS sold,
       sum(f.used) AS used, coalesce(any_value(last.on_hand), 0) + sum(f.received) - sum(f.sold) - sum(f.used) AS closing
FROM fresh f LEFT JOIN last ON last.branch_code = f.branch_code AND last.item_id = f.item_id
GROUP BY f.branch_code, f.item_id
"""

RETURNED_STOCK_SQL = OPEN_SALE_TOTALS_SQL.replace("captured = false AND status IS NOT NULL AND status <> '3'", "captured AND status = '3'") + """
, back AS (
  SELECT substr(sale_no, 1, 4) AS branch_code, item_id, sale_no, quantity FROM t WHERE NOT has_bom
  UNION ALL
  SELECT substr(t.sale_no, 1, 4), c.component_id, t.sale_no, round(t.quantity * c.recipe_qty, 4)
  FROM t JOIN c ON c.item_id = t.item_id AND c.usable WHERE t.has_bom
),
last AS (SELECT branch_code, item_id, arg_max(on_hand, ledger_no) AS on_hand FROM stock_ledger GROUP BY 1, 2)
SELECT b.branch_code, b.item_id, sum(b.quantity) AS returned, count(DISTINCT b.sale_no) AS sales, coalesce(any_value(last.on_hand), 0) AS opening,
       coalesce(any_value(last.on_hand), 0) + sum(b.quantity) AS closing
FROM back b LEFT JOIN last ON last.branch_code = b.branch_code AND last.item_id = b.item_id
WHERE b.branch_code IN (SELECT branch_code FROM branch) GROUP BY b.branch_code, b.item_id
"""
