"""The whole sales capture run: consumption, recipe adjustments, ledger posting and the captured flag.

``capture_sales`` declares every output; ``write_capture`` writes them as one snapshot.  Rerunning on the
written snapshot finds nothing to capture, because every selected sale is flagged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.operators import consumption as C
from storeledger.operators.ledger import post_movements
from storeledger.operators.numbering import assign_document_numbers
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.snapshots import Changes, Layer, apply_changes, write_snapshot
from storeledger.sources.tables import distinct_rows

Q18 = DecimalType(18, 4)
ADJUSTMENT_CODE = "ADJS"  # ledger source code of an adjustment
SALE_CODE = "SOLD"  # ledger source code of a sale


class CaptureRun(NamedTuple):
    consumption: DataFrame
    adjustments: DataFrame
    adjustment_lines: DataFrame
    ledger_rows: DataFrame
    sale: DataFrame
    rejects: DataFrame


def capture_sales(sale: DataFrame, sale_line: DataFrame, item: DataFrame, item_component: DataFrame,
                  branch: DataFrame, stock_ledger: DataFrame, run_time: str, year_code: str,
                  existing_adjustments: DataFrame | None = None) -> CaptureRun:
    """Declare one capture run over every uncaptured, uncancelled sale."""
    clean_sale = distinct_rows(sale, "sale")
    selected = C.with_branch(C.open_sales(clean_sale).select("sale_no", "txn_date", "status", "captured"),
                             branch).select("sale_no", "txn_date", "branch_code")
    basis = C.consumption_basis(selected, sale_line, item, item_component)
    # All outputs but the sales derive from these totals, so the sale lines are read and summed once.
    ensure_checkpoint_dir(sale.sparkSession)
    basis.totals = basis.totals.checkpoint()
    consumption = C.sale_consumption(basis.consumption)

    lines = C.bom_adjustment_lines(basis.exploded).checkpoint()
    # The ledger names every adjustment posted so far, so numbers continue even where only the ledger was kept.
    issued = stock_ledger.where(F.col("source_code") == ADJUSTMENT_CODE).select(F.col("source_no").alias("adjustment_no"))
    if existing_adjustments is not None:
        issued = issued.unionByName(existing_adjustments.select("adjustment_no"))
    headers = C.bom_adjustment_headers(lines).withColumn("_prefix", F.substring("sale_no", 1, 4))
    headers = assign_document_numbers(headers, "_prefix", ["txn_date", "sale_no"], year_code,
                                      number_col="adjustment_no", existing=issued,
                                      existing_col="adjustment_no").drop("_prefix")
    numbered_lines = lines.join(headers.select("sale_no", "adjustment_no"), "sale_no")
    adjustments = headers.select("adjustment_no", "branch_code", "txn_date", "remark", "status", "source_code",
                                 F.col("sale_no").alias("source_no"))
    adjustment_lines = numbered_lines.select("adjustment_no", F.col("line_no").alias("entry_no"), "item_id",
                                             "credit_qty", "debit_qty")

    direct = C.direct_sale_movements(basis.totals, stock_ledger.sparkSession.createDataFrame(
        [], "branch_code string, item_id string, on_hand decimal(18,4), reserved decimal(18,4), "
            "back_order decimal(18,4), ledger_no bigint"))
    movements = (direct.filter(F.col("branch_code").isNotNull()).select(
        "branch_code", "item_id", "txn_date", F.col("sale_no").alias("source_no"),
        F.lit(SALE_CODE).alias("source_code"), F.lit(0).cast(Q18).alias("qty_in"),
        F.col("quantity_out").alias("qty_out"))
        .unionByName(numbered_lines.filter(F.col("branch_code").isNotNull()).select(
            "branch_code", "item_id", "txn_date", F.col("adjustment_no").alias("source_no"),
            F.lit(ADJUSTMENT_CODE).alias("source_code"), F.col("debit_qty").cast(Q18).alias("qty_in"),
            F.col("credit_qty").cast(Q18).alias("qty_out"))))
    ledger_rows = post_movements(movements, stock_ledger)

    flagged = (clean_sale.join(selected.select("sale_no"), "sale_no", "left_semi")
               .withColumn("captured", F.lit(True))
               .withColumn("captured_at", F.lit(run_time).cast("timestamp_ntz")))
    next_sale = apply_changes(clean_sale, flagged, ["sale_no"])
    no_branch = direct.filter(F.col("branch_code").isNull()).select(
        "sale_no", F.lit(None).cast("bigint").alias("entry_no"), "item_id",
        F.lit(None).cast("string").alias("component_id"), F.lit("no_branch").alias("reason"))
    rejects = C.consumption_rejects(sale_line, selected, basis.exploded).unionByName(no_branch)
    return CaptureRun(consumption, adjustments, adjustment_lines, ledger_rows, next_sale, rejects)


def write_capture(run: CaptureRun, stock_ledger: DataFrame, root: str, base: dict[str, list[Layer]] | None = None) -> str:
    """Write the capture's tables as one committed snapshot: the next sale and ledger tables, the new
    adjustments and their lines, the consumption and the rejects.  Of the tables whose layers ``base`` gives, only new rows are
    written."""
    base = base or {}
    ledger_cols = stock_ledger.columns
    new_rows = run.ledger_rows.select(*[
        F.col(c) if c in run.ledger_rows.columns else F.lit(None).cast(stock_ledger.schema[c].dataType).alias(c)
        for c in ledger_cols])
    return write_snapshot({
        "sale": run.sale,
        "stock_ledger": Changes(new_rows, base["stock_ledger"]) if "stock_ledger" in base else stock_ledger.unionByName(new_rows),
        "adjustment": Changes(run.adjustments, base.get("adjustment", [])),
        "adjustment_line": Changes(run.adjustment_lines, base.get("adjustment_line", [])),
        "consumption": run.consumption, "rejects": run.rejects,
    }, root, "sales_capture")
