"""Faults of recipes and pack sizes, and the items that each fault reaches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import ensure_checkpoint_dir


def containing_items(components: DataFrame, items: DataFrame) -> DataFrame:
    """All (item_id, holder) pairs where ``holder`` contains one of ``items``, at any depth; an item on a loop holds itself.

    Each step climbs one level from the pairs found last and keeps only new ones, so it ends on loops too, after at most
    as many steps as the longest way up has levels.  Steps are written to the shared folder, which keeps plans short.
    """
    ensure_checkpoint_dir(components.sparkSession)
    up = components.select(F.col("component_id").alias("holder"), F.col("item_id").alias("next")).dropna().distinct().checkpoint()
    latest = items.select("item_id", F.col("item_id").alias("holder")).distinct()
    steps = []
    while True:
        above = latest.join(up, "holder").select("item_id", F.col("next").alias("holder")).distinct()
        for step in steps:
            above = above.join(step, ["item_id", "holder"], "left_anti")
        latest = above.checkpoint()
        steps.append(latest)
        if latest.isEmpty():
            return reduce(DataFrame.unionByName, steps)


def recipe_faults(item: DataFrame, components: DataFrame) -> DataFrame:
    """One row per item and kind of fault, with the number of other items that contain the item.

    ``missing``: flagged as having a recipe, but without component rows.  ``unknown_component``: names a component that is
    not in the catalog (a row without a component names none).  ``no_quantity``: a quantity is null or not above 0.
    ``loop``: the item contains itself.  Items that are only known from their component rows are tested too.
    """
    def fault(rows: DataFrame, problem: str) -> DataFrame:
        return rows.select("item_id", F.lit(problem).alias("problem"))

    known = item.select(F.col("item_id").alias("component_id"))
    own = [
        fault(item.where("has_bom").join(components, "item_id", "left_anti"), "missing"),
        fault(components.where("component_id IS NOT NULL").join(known, "component_id", "left_anti"), "unknown_component"),
        fault(components.where("quantity IS NULL OR quantity <= 0"), "no_quantity"),
    ]
    faults = reduce(DataFrame.unionByName, own).dropna(subset=["item_id"]).distinct()
    # Only an item that has components and is one can lie on a loop.
    inner = components.select("item_id").join(components.select(F.col("component_id").alias("item_id")), "item_id", "left_semi")
    holders = containing_items(components, faults.select("item_id").unionByName(inner))
    other = F.col("item_id") != F.col("holder")
    reach = holders.groupBy("item_id").agg(F.count_if(other).alias("reaches"))
    loops = fault(holders.where(~other), "loop")
    return faults.unionByName(loops).join(reach, "item_id", "left").select("item_id", "problem", F.coalesce("reaches", F.lit(0)).alias("reaches"))
