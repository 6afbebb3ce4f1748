"""Purchasing and stock transfers between branches.

Transfers and their lines share ``transfer_no``; lines are aggregated per transfer before any join to the
header, so a transfer with many lines reaches the join as one row.  The catalog and branch list are
size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast, round_money
from storeledger.functions.windows import global_row_number
from storeledger.operators.ledger import post_movements

Q18 = DecimalType(18, 4)
M18 = DecimalType(18, 2)
POSTED, CANCELLED, VOID, UNUSED, OPEN = "2", "3", "4", "5", "0"
NOT_USED = " NOT USED"  # appended to the remark of a cancelled stale order


def stock_on_hand(item: DataFrame, branch_stock: DataFrame, item_types: list[str] | None = None,
                  lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stock rows with positive on-hand whose item is in the catalog (optionally of the listed types), with
    the item's catalog attributes.  A null ledger number reads as 0.  ``lookups`` maps an attribute column
    (``brand_id``, ``model_id``, ``item_type``, ``measure_id``) to a (code, name) table; each adds
    ``<column>_name``."""
    cat = item.select("item_id", "barcode", "description", "brand_id", "model_id", "item_type", "measure_id")
    if item_types:
        cat = cat.filter(F.col("item_type").isin(list(item_types)))
    stock = branch_stock.filter(F.col("on_hand") > 0)
    out = stock.join(bounded_broadcast(cat), "item_id", "inner").select(
        "branch_code", "item_id", "on_hand", F.coalesce("ledger_no", F.lit(0)).cast("bigint").alias("ledger_no"),
        "barcode", "description", "brand_id", "model_id", "item_type", "measure_id")
    for col, table in (lookups or {}).items():
        names = bounded_broadcast(table.select(F.col("code").alias(col), F.col("name").alias(f"{col}_name")))
        out = out.join(names, col, "left")
    return out


def warehouse_routes(branch: DataFrame, warehouse_prefix: str = "W", store_prefix: str = "B") -> DataFrame:
    """Each warehouse sends to the active store with the smallest code.  The store is one scalar (a scalar
    subquery computed once), so no join is needed to attach it; with no active store there are no routes."""
    first_store = (branch.filter(F.col("branch_code").startswith(store_prefix) & (F.col("active") == F.lit(True)))
                   .select(F.min("branch_code")).scalar())
    houses = branch.filter(F.col("branch_code").startswith(warehouse_prefix)).select(
        F.col("branch_code").alias("origin"), first_store.alias("destination"))
    return houses.filter(F.col("destination").isNotNull())


def transfer_all_stock(on_hand: DataFrame, routes: DataFrame) -> DataFrame:
    """Lines of one unposted transfer per routed warehouse with stock: every positive on-hand item, numbered
    from 1 in item order.  The numbering runs over range partitions of (warehouse, item), so a warehouse
    stocking most of the catalog is still numbered by many tasks."""
    lines = on_hand.join(bounded_broadcast(routes), on_hand["branch_code"] == routes["origin"], "inner")
    numbered = global_row_number(lines, ["item_id"], out_col="line_no", keys=["origin"], few_keys=True)
    return numbered.select("origin", "destination", F.lit(OPEN).alias("status"), "line_no", "item_id",
                           F.col("on_hand").cast(Q18).alias("quantity"))


def pending_transfers(transfer: DataFrame) -> DataFrame:
    return transfer.filter(F.col("status").isNotNull() & ~F.col("status").isin(POSTED, CANCELLED, VOID))


def post_pending_transfers(transfer: DataFrame, transfer_line: DataFrame) -> DataFrame:
    """Pending transfers with their new status: void ('4') without lines, else posted ('2'), with the line
    count and total quantity (0 when voided)."""
    per = transfer_line.groupBy("transfer_no").agg(F.count(F.lit(1)).alias("lines"),
                                                   F.sum("quantity").alias("quantity"))
    out = pending_transfers(transfer).join(per, "transfer_no", "left")
    has_lines = F.coalesce(F.col("lines"), F.lit(0)) > 0
    return out.select(
        "transfer_no", "destination", "txn_date",
        F.when(has_lines, F.lit(POSTED)).otherwise(F.lit(VOID)).alias("new_status"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast(Q18).alias("quantity"))


def inbound_movements(posted: DataFrame, transfer_line: DataFrame) -> DataFrame:
    """Stock added at the destination for each line of the posted transfers, dated as the transfer.  Lines
    without an item and transfers without a destination have no ledger to go to and are left out."""
    heads = posted.filter((F.col("new_status") == POSTED) & F.col("destination").isNotNull()).select(
        "transfer_no", "destination", "txn_date")
    lines = transfer_line.filter(F.col("item_id").isNotNull())
    return heads.join(lines, "transfer_no", "inner").select(
        F.col("destination").alias("branch_code"), "item_id", "txn_date",
        F.col("transfer_no").alias("source_no"), "entry_no", F.col("quantity").cast(Q18).alias("qty_in"),
        F.lit(0).cast(Q18).alias("qty_out"))


def post_transfers_to_ledger(posted: DataFrame, transfer_line: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """New destination ledger rows, numbered per key in (date, transfer number, line number) order."""
    return post_movements(inbound_movements(posted, transfer_line), stock_ledger,
                          order=("txn_date", "source_no", "entry_no", "qty_in"))


def selected_for_recosting(transfer: DataFrame, branch: DataFrame, since: str,
                           origins: list[str]) -> DataFrame:
    """Transfers dated from ``since``, not cancelled, numbered with a listed origin prefix, and sent to a
    known branch."""
    prefix = F.lit(False)
    for p in origins:
        prefix = prefix | F.col("transfer_no").startswith(p)
    t = transfer.filter((F.col("txn_date") >= F.lit(since).cast("date")) & F.col("status").isNotNull()
                        & (F.col("status") != CANCELLED) & prefix)
    known = bounded_broadcast(branch.select(F.col("branch_code").alias("destination")))
    return t.join(known, "destination", "left_semi")


def recost_transfer_lines(selected: DataFrame, transfer_line: DataFrame, item: DataFrame) -> DataFrame:
    """Lines of the selected transfers with the item's current unit price as new cost; lines of unknown items
    keep their cost."""
    prices = bounded_broadcast(item.select("item_id", F.col("unit_price").alias("_price")))
    lines = transfer_line.join(selected.select("transfer_no"), "transfer_no", "left_semi")
    out = lines.join(prices, "item_id", "left")
    known = F.col("_price").isNotNull()
    return out.select("transfer_no", "entry_no", "item_id", "quantity", F.col("cost").alias("old_cost"),
                      F.when(known, F.col("_price")).otherwise(F.col("cost")).cast(M18).alias("new_cost"),
                      known.alias("recosted"))


def recost_transfer_totals(selected: DataFrame, recosted: DataFrame) -> DataFrame:
    """New total per selected transfer: sum of new cost x quantity over recosted lines, rounded half up to
    cents after summing; 0 with no such lines."""
    sums = (recosted.filter("recosted").groupBy("transfer_no")
            .agg(F.sum(F.col("new_cost") * F.col("quantity")).alias("_sum"),
                 F.count(F.lit(1)).alias("known_lines")))
    out = selected.select("transfer_no", F.col("total").alias("old_total")).join(sums, "transfer_no", "left")
    return out.select("transfer_no", F.col("old_total").cast(M18).alias("old_total"),
                      round_money(F.coalesce("_sum", F.lit(0))).alias("new_total"),
                      F.coalesce("known_lines", F.lit(0)).cast("bigint").alias("known_lines"))


def cancel_stale_orders(purchase_order: DataFrame, receipt_line: DataFrame, as_of: str,
                        days: int = 60) -> DataFrame:
    """Orders dated on or before ``as_of - days``, still open (status not 2, 3 or 5, not null) and never
    received, with new status '5' and ' NOT USED' appended to the remark (null reads as empty).  Receipt lines
    with a null order number are ignored."""
    if days <= 0:
        raise ValueError("days must be positive")
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    stale = purchase_order.filter((F.col("txn_date") <= cutoff) & F.col("status").isNotNull()
                                  & ~F.col("status").isin(POSTED, CANCELLED, UNUSED))
    received = receipt_line.select("order_no").filter(F.col("order_no").isNotNull())
    return stale.join(received, "order_no", "left_anti").select(
        "order_no", "txn_date", F.col("status").alias("old_status"), F.lit(UNUSED).alias("new_status"),
        F.concat(F.coalesce(F.col("remark"), F.lit("")), F.lit(NOT_USED)).alias("new_remark"))
