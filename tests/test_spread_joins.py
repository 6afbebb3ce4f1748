"""Joins of sales with their lines keep their parts small instead of one part per core."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger.operators.consumption import sale_item_totals
from storeledger.streaming.jobs import arrived_pairs


def parts(df):
    return df.select(F.spark_partition_id().alias("part")).distinct().count()


def test_sale_totals_stay_in_many_parts(spark):
    sales = spark.range(0, 400, 1, 1).select(F.format_string("B001%06d", "id").alias("sale_no"))
    lines = sales.select("sale_no", F.lit(1).alias("entry_no"), F.lit("A").alias("item_id"), F.lit("+").alias("sign"),
                         F.lit(2).cast("decimal(18,4)").alias("quantity"))
    item = spark.createDataFrame([("A", False)], "item_id string, has_bom boolean")
    totals = sale_item_totals(sales, lines.unionByName(lines), item)
    assert totals.count() == 400 and totals.where("quantity = 2 and lines = 1").count() == 400
    assert parts(totals) == 8  # the session's shuffle partitions


def test_arriving_lines_meet_their_sales_in_many_parts(spark):
    sales = spark.range(0, 400, 1, 1).select(F.format_string("B001%06d", "id").alias("sale_no"), F.lit("2").alias("status"))
    lines = sales.select("sale_no", F.lit(1).alias("entry_no"))
    old, new = F.col("sale_no") < "B001000100", F.col("sale_no") >= "B001000100"
    pairs = arrived_pairs(lines.where(new), lines.where(old), sales.where(new), sales.where(old))
    assert pairs.count() == 300  # old lines met old sales before
    assert parts(pairs) == 8
