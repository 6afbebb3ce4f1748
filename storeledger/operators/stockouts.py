"""Times at which a branch had run out of an item, and what it probably failed to sell meanwhile.

The ledger is summed per (branch, item, day) before anything else, so a window holds at most one row per day of a
key, however busy the key is.  All windows share one partitioning and cost a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import bounded_broadcast
from storeledger.operators.ledger import KEY, _net

SOLD = "SOLD"  # source code of stock that left with a sale


def daily_balances(branch_stock: DataFrame, stock_ledger: DataFrame, as_of: str, sales_days: int) -> DataFrame:
    """Closing balance of each key on each day with counted ledger rows, and the day until which it holds.

    Counted rows are dated after the key's beginning date (all rows if it is null).  Rows without a date come first and
    only add to the balance.  ``sold_before`` is the quantity sold in the ``sales_days`` days before, counted or not.
    """
    last = F.lit(as_of).cast("date")
    sold = F.when(F.upper(F.trim("source_code")) == SOLD, F.col("qty_out"))
    daily = (stock_ledger.where(F.col("txn_date").isNull() | (F.col("txn_date") <= last))
             .groupBy(*KEY, "txn_date").agg(F.sum(_net()).alias("net"), F.sum(sold).alias("sold")))
    rows = daily.join(branch_stock.select(*KEY, "begin_date", "begin_qty"), KEY)
    rows = rows.withColumn("counted", F.col("begin_date").isNull() | F.coalesce(F.col("txn_date") > F.col("begin_date"), F.lit(False)))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("day", F.unix_date("txn_date")).select(
        *KEY, "day", "txn_date", "counted",
        (F.coalesce("begin_qty", F.lit(0)) + F.coalesce(F.sum(F.when(F.col("counted"), F.col("net"))).over(so_far), F.lit(0))).alias("balance"),
        F.coalesce(F.sum("sold").over(by_day.rangeBetween(-sales_days, -1)), F.lit(0)).alias("sold_before"))
    return rows.where(F.col("counted") & F.col("day").isNotNull()).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("txn_date").over(by_day), 1), last))


def stockout_losses(branch_stock: DataFrame, stock_ledger: DataFrame, item: DataFrame, as_of: str, sales_days: int = 28) -> DataFrame:
    """Unbroken runs of days on which a key's balance was 0 or less, up to ``as_of``.

    The lost quantity is the run's length times the average daily sales of the ``sales_days`` days before it, and its
    value uses the selling price (null for an item missing from the catalog).  ``open`` marks runs that reach ``as_of``.
    """
    so_far = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily_balances(branch_stock, stock_ledger, as_of, sales_days)
    # Days of one run have equally many days with stock before them.
    runs = (balances.withColumn("run", F.count_if(F.col("balance") > 0).over(so_far)).where(F.col("balance") <= 0)
            .groupBy(*KEY, "run").agg(F.min("txn_date").alias("started_on"), F.max("until").alias("ended_on"),
                                      F.min_by("sold_before", "day").alias("sold_before")))
    days = (F.datediff("ended_on", "started_on") + 1).cast("bigint")
    runs = runs.withColumn("days", days).withColumn("lost_quantity", F.col("days") * F.col("sold_before").cast("double") / sales_days)
    prices = bounded_broadcast(item.select("item_id", "selling_price"))
    return runs.join(prices, "item_id", "left").select(
        *KEY, "started_on", "ended_on", "days", (F.col("ended_on") == F.lit(as_of).cast("date")).alias("open"), "lost_quantity",
        (F.col("lost_quantity") * F.col("selling_price").cast("double")).alias("lost_value"))
