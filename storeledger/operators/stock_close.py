"""The nightly stock close: transfers and sales of all branches posted to the stock ledger in one pass.

Pending transfers bring stock to their destination; uncaptured sales take sold items and recipe components from their branch.
All three kinds become movements of one shape, so the ledger is numbered and balanced once, and every branch and item ends with
one closing balance.  The ledger names the transfer or the sale as a movement's source, so a document that arrives again posts
nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import bounded_broadcast
from storeledger.operators.ledger import KEY, Q18, post_movements
from storeledger.operators.transfers import POSTED

RECEIVED, SOLD, USED = "TRIN", "SOLD", "ADJS"  # ledger source codes of received, sold and used quantities

RETURN_MARK = " cancelled"  # follows the sale number in the ledger and in the remark of the adjustment


class Movements(NamedTuple):
    """Movements that the ledger can take, and those that it can't, with a reason."""

    accepted: DataFrame
    rejected: DataFrame


def _consumed(totals: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """What the sales consumed: sold items without a recipe, and recipe components."""
    sold, used = (rows.select("branch_code", F.col("sale_no").alias("source_no"), F.lit(code).alias("source_code"), F.col(item).alias("item_id"),
                              "txn_date", "quantity")
                  for rows, code, item in ((totals.where("not has_bom"), SOLD, "item_id"), (recipe_lines, USED, "component_id")))
    return sold.unionByName(used)


def returned_movements(totals: DataFrame, recipe_lines: DataFrame, day: str) -> DataFrame:
    """Movements that on ``day`` bring back what the sales had consumed.  They carry the source codes of what they undo, so usage by source
    code nets out, and a source number of their own, as the sale's is taken.  ``sold_on`` orders them."""
    back = _consumed(totals, recipe_lines).groupBy(*KEY, "source_no", "source_code", F.col("txn_date").alias("sold_on")).agg(
        F.sum("quantity").cast(Q18).alias("qty_in"))
    return back.withColumns({"source_no": F.concat("source_no", F.lit(RETURN_MARK)), "txn_date": F.lit(day).cast("date"),
                             "qty_out": F.lit(0).cast(Q18)})


def stock_movements(transfers: DataFrame, transfer_line: DataFrame, totals: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """One movement per document, branch, item and kind.

    ``transfers`` has the newly posted transfers (transfer_no, destination, txn_date, new_status), ``totals`` the sold quantities per sale
    and item, ``recipe_lines`` the components that they use, each rounded on its own.
    """
    lines = transfers.where(F.col("new_status") == POSTED).select("transfer_no", "destination", "txn_date").join(
        transfer_line.select("transfer_no", "item_id", "quantity"), "transfer_no")
    moved = lines.select(F.col("destination").alias("branch_code"), F.col("transfer_no").alias("source_no"), F.lit(RECEIVED).alias("source_code"),
                         "item_id", "txn_date", "quantity").unionByName(_consumed(totals, recipe_lines))
    moved = moved.groupBy(*KEY, "txn_date", "source_no", "source_code").agg(F.sum("quantity").cast(Q18).alias("quantity"))
    inbound = F.col("source_code") == RECEIVED
    zero = F.lit(0).cast(Q18)
    return moved.withColumns({"qty_in": F.when(inbound, F.col("quantity")).otherwise(zero),
                              "qty_out": F.when(inbound, zero).otherwise(F.col("quantity"))}).drop("quantity")


def sort_out(movements: DataFrame, branch: DataFrame) -> Movements:
    """Movements of known branches that name an item, and the others."""
    known = bounded_broadcast(branch.select(F.col("branch_code").alias("_known")))
    reason = (F.when(F.col("_known").isNull(), "no_branch").when(F.coalesce("item_id", F.lit("")) == "", "no_item"))
    sorted_out = movements.join(known, F.col("branch_code") == F.col("_known"), "left").withColumn("reason", reason).drop("_known")
    return Movements(sorted_out.where("reason is null").drop("reason"), sorted_out.where("reason is not null"))


def post_to_ledger(movements: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """The movements' new ledger rows, by date within each branch and item."""
    return post_movements(movements, stock_ledger, order=("txn_date", "source_no", "source_code"))


def closing_balances(ledger_rows: DataFrame) -> DataFrame:
    """What each branch had of each item before the run's ledger rows, what they moved, and what is left."""
    def moved(code: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("source_code") == code, F.col(column))), F.lit(0)).cast(Q18)

    before = F.col("on_hand") - F.col("qty_in") + F.col("qty_out")
    return ledger_rows.groupBy(*KEY).agg(
        F.min_by(before, "ledger_no").cast(Q18).alias("opening"), moved(RECEIVED, "qty_in").alias("received"), moved(SOLD, "qty_out").alias("sold"),
        moved(USED, "qty_out").alias("used"), F.max_by("on_hand", "ledger_no").cast(Q18).alias("closing"))


def returned_balances(ledger_rows: DataFrame) -> DataFrame:
    """What each branch got back of each item, from how many sales, and its stock before and after."""
    return ledger_rows.groupBy(*KEY).agg(
        F.sum("qty_in").cast("decimal(28,4)").alias("returned"), F.count_distinct("source_no").alias("sales"),
        F.min_by(F.col("on_hand") - F.col("qty_in"), "ledger_no").cast(Q18).alias("opening"),
        F.max_by("on_hand", "ledger_no").cast("decimal(28,4)").alias("closing"))
