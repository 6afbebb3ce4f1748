"""Sales analytics over the whole history: best sellers, distinct-item estimates, nested recipe expansion and
a daily demand forecast.

All of them start from the per-(sale, item) totals of the consumption jobs, so resent copies, reversed lines and
lines without an item are handled once, in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast
from storeledger.session import ensure_checkpoint_dir

MAX_LEVELS = 20  # recipe paths deeper than this count as cycles
PATH_QTY = DecimalType(24, 12)  # product of recipe quantities along a path; times EDGE_QTY it keeps 11 decimals
EDGE_QTY = DecimalType(18, 4)
LEAF_QTY = DecimalType(38, 8)


def top_selling_items(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` items per (branch, month) by quantity sold (ties by item id), with the number of sales.

    ``totals`` has one row per (sale, item) with ``branch_code``, ``txn_date`` and ``quantity``.  The rank
    filter lets Spark keep only the top rows per group before the shuffle.
    """
    monthly = (totals.withColumn("month", F.trunc("txn_date", "month").cast("date"))
               .groupBy("branch_code", "month", "item_id")
               .agg(F.sum("quantity").cast("decimal(28,4)").alias("quantity"), F.count(F.lit(1)).alias("sales")))
    w = Window.partitionBy("branch_code", "month").orderBy(F.col("quantity").desc(), F.col("item_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top_n).select(
        "branch_code", "month", F.col("rank").cast("int"), "item_id", "quantity", "sales")


def distinct_items_estimate(totals: DataFrame, method: str = "exact", relative_error: float = 0.01,
                            grain: tuple[str, ...] = ("branch_code", "txn_date")) -> DataFrame:
    """Number of different items sold per ``grain`` (branch and day by default).

    ``method="exact"`` counts in two aggregation steps, (grain, item) then grain, both partially aggregated
    map-side.  At branch-day grain a group holds at most the catalog, so its exact item set is smaller than a
    HyperLogLog++ buffer precise enough for a 5% bound, and Spark's HyperLogLog++ (which has no sparse mode)
    can miss an item on tiny sets.  ``method="sketch"`` uses ``approx_count_distinct`` and suits coarse
    grains (a branch's month or year) with many items per group.
    """
    grain = list(grain)
    if method == "sketch":
        est = F.approx_count_distinct("item_id", relative_error)
        return totals.groupBy(*grain).agg(est.cast("double").alias("distinct_items"))
    per_item = totals.groupBy(*grain, "item_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_item.groupBy(*grain).agg(F.count(F.lit(1)).cast("double").alias("distinct_items"))


def recipe_graph(item: DataFrame, item_component: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recipe items, edges).  A recipe item has the recipe flag and at least one component row; edges are the
    component rows with a quantity.  Both are bounded by the catalog and size-checked for broadcast."""
    parents = item_component.select("item_id").distinct()
    recipes = item.filter(F.col("has_bom") == F.lit(True)).select("item_id").join(parents, "item_id", "left_semi")
    edges = item_component.filter(F.col("quantity").isNotNull()).select(
        F.col("item_id").alias("parent"), F.col("component_id").alias("child"),
        F.col("quantity").cast(EDGE_QTY).alias("q"))
    return bounded_broadcast(recipes), bounded_broadcast(edges)


def multi_level_bom(item: DataFrame, item_component: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Every recipe item expanded through nested recipes down to leaf components.

    Expansion proceeds one level per step over the frontier of open paths (each step a broadcast join with the
    recipe edges); a path that revisits an item, or would go deeper than ``max_levels``, is a cycle and marks
    its top item.  Each step's frontier is checkpointed, so the plan and the recomputation stay bounded.
    Result per (item, leaf): summed path quantity (8 decimals), deepest level, and the item's cycle flag.
    """
    ensure_checkpoint_dir(item.sparkSession)
    recipes, edges = recipe_graph(item, item_component)
    rset = recipes.select(F.col("item_id").alias("_r"))
    frontier = recipes.join(edges, recipes["item_id"] == edges["parent"], "inner").select(
        F.col("item_id").alias("top"), F.col("child").alias("node"), F.col("q").cast(PATH_QTY).alias("qty"),
        F.lit(1).alias("depth"), F.array(F.col("item_id")).alias("path"))
    leaves, cycles = None, None
    for _ in range(max_levels):
        tagged = frontier.join(F.broadcast(rset), frontier["node"] == F.col("_r"), "left").withColumn(
            "_is_recipe", F.col("_r").isNotNull()).drop("_r")
        tagged = tagged.checkpoint()
        leaf = tagged.filter(~F.col("_is_recipe")).select("top", F.col("node").alias("leaf_id"), "qty", "depth")
        cyc = tagged.filter(F.col("_is_recipe") & (F.array_contains("path", F.col("node"))
                                                  | (F.col("depth") >= max_levels))).select("top")
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        cycles = cyc if cycles is None else cycles.unionByName(cyc)
        open_paths = tagged.filter(F.col("_is_recipe") & ~F.array_contains("path", F.col("node"))
                                   & (F.col("depth") < max_levels))
        frontier = open_paths.join(edges, open_paths["node"] == edges["parent"], "inner").select(
            "top", F.col("child").alias("node"), (F.col("qty") * F.col("q")).cast(PATH_QTY).alias("qty"),
            (F.col("depth") + 1).alias("depth"), F.concat("path", F.array("node")).alias("path"))
        if frontier.isEmpty():
            break
    flags = cycles.distinct().withColumn("cycle", F.lit(True))
    out = leaves.groupBy("top", "leaf_id").agg(F.round(F.sum("qty"), 8).cast(LEAF_QTY).alias("quantity"),
                                               F.max("depth").cast("int").alias("depth"))
    return (out.join(flags, "top", "left")
            .select(F.col("top").alias("item_id"), "leaf_id", "quantity", "depth",
                    F.coalesce("cycle", F.lit(False)).alias("cycle")))


def baskets(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """The different items (sale_no, item_id) that guests bought together, written once to the shared folder."""
    ensure_checkpoint_dir(sales.sparkSession)
    return lines.join(sales.select("sale_no"), "sale_no", "left_semi").select("sale_no", "item_id").distinct().checkpoint()


def item_affinity(basket: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of items that occur together in at least one of ``one_in`` baskets, and how much more often than by chance (lift).

    A pair can't be more common than its rarer item, so rarer items leave the baskets before pairs are formed.  At most ``one_in``
    times the average basket's items remain, however large the catalog is.
    """
    total = basket.select(F.count_distinct("sale_no").alias("n")).first().n
    common = basket.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * one_in >= total)
    kept = basket.join(F.broadcast(common.select("item_id")), "item_id", "left_semi")
    items = kept.groupBy("sale_no").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    firsts = items.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    together = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") * one_in >= total)
    for side in ("a", "b"):
        together = together.join(F.broadcast(common.select(F.col("item_id").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}"))), f"item_{side}")
    lift = (F.col("baskets") * F.lit(total)).cast("double") / (F.col("baskets_a") * F.col("baskets_b"))
    return together.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
