"""What menu items earn, and what stock goes missing: sales compared with recipe costs and with the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import bounded_broadcast

USAGE_CODES = ("sold", "adjs")  # ledger source codes of sales and of recipe components, in lower case
KEY_MONTH = ["branch_code", "month", "item_id"]


def unit_costs(item: DataFrame, item_component: DataFrame) -> DataFrame:
    """Per catalog item, what one unit costs: its components one recipe level deep, or its own price if it has no usable recipe row."""
    prices = item.select(F.col("item_id").alias("component_id"), F.col("unit_price").alias("_price"))
    recipes = item_component.where("quantity is not null").join(bounded_broadcast(prices), "component_id").groupBy("item_id").agg(
        F.sum(F.col("quantity") * F.col("_price")).alias("_recipe"))
    cost = F.when(F.col("has_bom"), F.coalesce("_recipe", "unit_price")).otherwise(F.col("unit_price"))
    return item.join(recipes, "item_id", "left").select("item_id", cost.cast("decimal(20,6)").alias("unit_cost"))


def menu_margins(sales: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Quantity, revenue before discounts, ingredient cost and margin per branch, month and item; ``sales`` has sale_no and txn_date, ``lines`` the
    forward lines.  Cost and margin are null for items that the catalog lacks."""
    cents = lambda c: F.round(c, 2).cast("decimal(28,2)")
    sold = lines.join(sales, "sale_no").groupBy(
        F.substring("sale_no", 1, 4).alias("branch_code"), F.trunc("txn_date", "month").alias("month"), "item_id").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"), cents(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue"))
    # 17 digits of the quantity leave room for all decimals of the product.
    cost = cents(F.col("quantity").cast("decimal(17,4)") * F.col("unit_cost"))
    return sold.join(bounded_broadcast(costs), "item_id", "left").withColumn("cost", cost).select(
        *KEY_MONTH, "quantity", "revenue", "cost", (F.col("revenue") - F.col("cost")).cast("decimal(28,2)").alias("margin"))


def usage_variance(consumption: DataFrame, stock_ledger: DataFrame, item: DataFrame) -> DataFrame:
    """What the sales of each branch, month and item should have used, what the ledger says left, and the difference with its value.

    ``consumption`` holds exact quantities (branch_code, txn_date, item_id, quantity).  Receipts and transfers don't count as use."""
    month = F.trunc("txn_date", "month").alias("month")
    expected = consumption.groupBy("branch_code", month, "item_id").agg(F.round(F.sum("quantity"), 4).alias("expected"))
    actual = stock_ledger.where(F.lower(F.trim("source_code")).isin(*USAGE_CODES)).groupBy("branch_code", month, "item_id").agg(
        F.sum(F.col("qty_out") - F.col("qty_in")).alias("actual"))
    both = expected.join(actual, KEY_MONTH, "full_outer").select(*KEY_MONTH, *[
        F.coalesce(c, F.lit(0)).cast("decimal(28,4)").alias(c) for c in ("expected", "actual")])
    variance = both.withColumn("variance", (F.col("actual") - F.col("expected")).cast("decimal(28,4)"))
    return variance.join(bounded_broadcast(item.select("item_id", "unit_price")), "item_id", "left").select(
        *KEY_MONTH, "expected", "actual", "variance", F.round(F.col("variance") * F.col("unit_price"), 2).cast("decimal(28,2)").alias("value"))
