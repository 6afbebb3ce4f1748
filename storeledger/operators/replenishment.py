"""Refilling stores from warehouses.

Needs and offers of an item are laid end to end on one line, each in the order in which it is served.  Where a need and an offer
cover the same stretch, the warehouse sends that much to the store.  Cutting the line at the ends of both gives every such stretch
exactly once, in one pass over the ends; no need ever meets all offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.operators.ledger import KEY
from storeledger.operators.transfers import pending_transfers

QUANTITY = DecimalType(28, 4)


def store_needs(used: DataFrame, stores: DataFrame, branch_stock: DataFrame, transfer: DataFrame, transfer_line: DataFrame) -> DataFrame:
    """What each store lacks of the items it used: branch_code, item_id, need.

    ``used`` holds the exact consumption (branch_code, item_id, quantity) of the period to refill.  Stock at hand and on its way is
    taken off."""
    total = used.join(F.broadcast(stores), "branch_code", "left_semi").groupBy(*KEY).agg(F.round(F.sum("quantity"), 4).alias("used"))
    coming = (pending_transfers(transfer).select("transfer_no", F.col("destination").alias("branch_code"))
              .join(transfer_line.select("transfer_no", "item_id", "quantity"), "transfer_no")
              .groupBy(*KEY).agg(F.sum("quantity").alias("coming")))
    zero = F.lit(0)
    need = F.col("used") - F.coalesce("on_hand", zero) - F.coalesce("coming", zero)
    return (total.join(branch_stock.select(*KEY, "on_hand"), KEY, "left").join(coming, KEY, "left")
            .select(*KEY, need.cast(QUANTITY).alias("need")).where("need > 0"))


def warehouse_offers(branch_stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """What each warehouse can give away: branch_code, item_id, offer."""
    offer = (F.col("on_hand") - F.col("reserved")).cast(QUANTITY)
    return branch_stock.join(F.broadcast(warehouses), "branch_code", "left_semi").select(*KEY, offer.alias("offer")).where("offer > 0")


def allocate(needs: DataFrame, offers: DataFrame) -> DataFrame:
    """Serve the largest needs first (ties by store), emptying the warehouses in the order of their codes.

    One row per origin, destination and item with its quantity and the store's whole need; what no warehouse can give has no
    origin.  A window holds one item's branches.
    """
    by_item = Window.partitionBy("item_id")
    need_ends = needs.select("item_id", F.sum("need").over(by_item.orderBy(F.desc("need"), "branch_code")).alias("end"),
                             F.struct(F.col("branch_code").alias("code"), "need").alias("store"), F.lit(None).cast("string").alias("origin"))
    offer_ends = offers.select("item_id", F.sum("offer").over(by_item.orderBy("branch_code")).alias("end"),
                               F.lit(None).cast(need_ends.schema["store"].dataType).alias("store"), F.col("branch_code").alias("origin"))
    ends = need_ends.unionByName(offer_ends)
    along = by_item.orderBy("end")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        F.first("origin", ignorenulls=True).over(onwards).alias("origin"), F.first("store", ignorenulls=True).over(onwards).alias("store"), "item_id",
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).cast(QUANTITY).alias("quantity"))
    return pieces.where("quantity > 0 and store is not null").select(
        "origin", F.col("store.code").alias("destination"), "item_id", "quantity", F.col("store.need").alias("need"))
