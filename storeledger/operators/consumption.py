"""Sales to stock consumption.

A sold item either consumes itself or, when it has a recipe (``has_bom``), consumes the components of its recipe,
one recipe level deep.  The jobs here select the sales to capture, total each sale's forward lines per item,
expand recipes, pair direct items with the branch's stock figures, and build the recipe adjustment documents.

Plan shape: sale lines are de-duplicated (partial aggregation collapses resent copies before the shuffle),
joined to the selected sales on ``sale_no`` and summed per (sale, item) without a further exchange.  The recipe
rows and the catalog flags are size-checked broadcasts, so the hot best-selling item never meets a shuffle on
its own key; only the final per-(branch, item) sums shuffle on that key, after map-side partial aggregation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast, branch_of, round_qty, spread
from storeledger.sources.tables import distinct_rows

SOLD_SIGN = "+"
CANCELLED = "3"
CLOSED = "2"
BOM_REMARK = " BOM Utility"  # appended to the sale number to form the adjustment remark
ADJUSTMENT_SOURCE = "SO"

# Exact product of a sold quantity and a recipe quantity: decimal(18,4) x decimal(18,4) = decimal(37,8).
EXACT = DecimalType(37, 8)
Q18 = DecimalType(18, 4)


def open_sales(sale: DataFrame) -> DataFrame:
    """Sales neither captured nor cancelled; a null flag or status does not qualify."""
    return sale.filter((F.col("captured") == F.lit(False)) & F.col("status").isNotNull()
                       & (F.col("status") != CANCELLED))


def closed_sales(sale: DataFrame) -> DataFrame:
    """Completed sales (status 2), captured or not."""
    return sale.filter(F.col("status") == CLOSED)


def not_cancelled(sale: DataFrame) -> DataFrame:
    return sale.filter(F.col("status").isNotNull() & (F.col("status") != CANCELLED))


def branch_lookup(branch: DataFrame) -> DataFrame:
    """(code, name) of every branch, broadcast when its size is checked."""
    return bounded_broadcast(branch.select(F.col("branch_code").alias("_branch"),
                                           F.col("name").alias("branch_name")))


def with_branch(df: DataFrame, branch: DataFrame, doc_col: str = "sale_no") -> DataFrame:
    """Add ``branch_code`` and ``branch_name`` of the branch named by the document number's prefix; null when
    no branch has that code."""
    b = branch_lookup(branch)
    return (df.join(b, branch_of(doc_col) == F.col("_branch"), "left")
              .withColumnRenamed("_branch", "branch_code"))


def forward_lines(sale_line: DataFrame) -> DataFrame:
    """De-duplicated forward lines ('+' exactly) that name an item."""
    lines = distinct_rows(sale_line.select("sale_no", "entry_no", "item_id", "sign", "quantity"), "sale_line")
    return lines.filter((F.col("sign") == SOLD_SIGN) & F.col("item_id").isNotNull() & (F.col("item_id") != ""))


def item_flags(item: DataFrame) -> DataFrame:
    """Recipe flag per catalog item (null counts as false), size-checked for broadcast."""
    return bounded_broadcast(item.select("item_id", F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom")))


def sale_item_totals(sales: DataFrame, sale_line: DataFrame, item: DataFrame) -> DataFrame:
    """Sold quantity per (sale, item) over forward lines of the given sales.

    ``sales`` carries ``sale_no`` plus any sale attributes to keep (for example ``txn_date``, ``branch_code``).
    Reversed and unsigned lines are ignored, never subtracted.  Result: the sale attributes, ``item_id``,
    ``quantity``, ``lines`` (entries summed) and ``has_bom`` (false for items missing from the catalog).
    """
    keep = [c for c in sales.columns if c != "sale_no"]
    joined = spread(forward_lines(sale_line), "sale_no").join(sales, "sale_no", "inner")
    totals = (joined.groupBy("sale_no", "item_id", *keep)
              .agg(F.sum("quantity").cast(Q18).alias("quantity"), F.count(F.lit(1)).alias("lines")))
    return (totals.join(item_flags(item), "item_id", "left")
            .withColumn("has_bom", F.coalesce(F.col("has_bom"), F.lit(False))))


def recipe_rows(item_component: DataFrame, item: DataFrame, broadcast: bool = True) -> DataFrame:
    """Recipe rows with a ``usable`` flag: a known component and a quantity.  Bounded by the catalog and, with
    ``broadcast``, broadcast after a size check (callers that broadcast a larger table built from these rows
    pass False, so the rows are counted once, as part of that table)."""
    known = item.select(F.col("item_id").alias("_known"))
    if broadcast:
        known = bounded_broadcast(known)
    rows = (item_component.select("item_id", "entry_no", "component_id", F.col("quantity").alias("recipe_qty"))
            .join(known, F.col("component_id") == F.col("_known"), "left")
            .withColumn("usable", F.col("_known").isNotNull() & F.col("recipe_qty").isNotNull())
            .drop("_known"))
    return bounded_broadcast(rows) if broadcast else rows


def explode_bom(totals: DataFrame, item_component: DataFrame, item: DataFrame) -> DataFrame:
    """One row per recipe total and recipe row of its item, one level deep.

    ``status`` is 'ok' with the exact product in ``exact_qty`` and ``quantity`` rounded half up to 4 decimals;
    'skipped' (null quantity) for a row with no quantity or an unknown component; 'no_recipe' (one row with
    null entry, component and quantity) for a recipe item that has no rows.  The parent is never consumed.
    """
    recipes = recipe_rows(item_component, item)
    bom = totals.filter("has_bom").drop("has_bom", "lines").withColumnRenamed("quantity", "sold")
    out = bom.join(recipes, "item_id", "left")
    exact = (F.col("sold").cast(Q18) * F.col("recipe_qty").cast(Q18)).cast(EXACT)
    status = (F.when(F.col("entry_no").isNull(), F.lit("no_recipe"))
              .when(F.col("usable"), F.lit("ok")).otherwise(F.lit("skipped")))
    return (out.withColumn("status", status)
            .withColumn("exact_qty", F.when(F.col("status") == "ok", exact))
            .withColumn("quantity", round_qty("exact_qty"))
            .drop("usable", "recipe_qty"))


def direct_sale_movements(totals: DataFrame, branch_stock: DataFrame) -> DataFrame:
    """One outbound movement per non-recipe (sale, item) total, with the branch's current stock figures
    (0 when the branch has no stock row or a figure is null) and its last ledger number (0 when absent)."""
    stock = branch_stock.select(
        F.col("branch_code").alias("_b"), F.col("item_id").alias("_i"),
        "on_hand", "reserved", "back_order", F.col("ledger_no").alias("last_ledger_no"))
    direct = totals.filter(~F.col("has_bom"))
    out = direct.join(stock, (F.col("branch_code") == F.col("_b")) & (F.col("item_id") == F.col("_i")), "left")
    zero = F.lit(0).cast(Q18)
    return out.select(
        "sale_no", "branch_code", "item_id", "txn_date",
        F.col("quantity").cast(Q18).alias("quantity_out"),
        F.coalesce("on_hand", zero).cast(Q18).alias("on_hand"),
        F.coalesce("reserved", zero).cast(Q18).alias("reserved"),
        F.coalesce("back_order", zero).cast(Q18).alias("back_order"),
        F.coalesce("last_ledger_no", F.lit(0)).cast("bigint").alias("last_ledger_no"),
    )


def consumption_map(item: DataFrame, item_component: DataFrame) -> DataFrame:
    """What one unit of each catalog item consumes: a non-recipe item consumes itself (factor 1, 'direct'); a
    recipe item consumes each usable recipe row (its component and quantity, 'bom'), or nothing ('none') when it
    has no usable row.  Bounded by the catalog and its recipes, and broadcast after a size check."""
    flags = item.select("item_id", F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"))
    direct = flags.filter(~F.col("has_bom")).select(
        "item_id", F.col("item_id").alias("consumed_id"), F.lit(1).cast(Q18).alias("factor"),
        F.lit("direct").alias("kind"))
    rows = recipe_rows(item_component, item, broadcast=False).filter("usable")
    bom = rows.join(flags.filter("has_bom").select("item_id"), "item_id", "left_semi").select(
        "item_id", F.col("component_id").alias("consumed_id"), F.col("recipe_qty").cast(Q18).alias("factor"),
        F.lit("bom").alias("kind"))
    none = flags.filter("has_bom").join(rows.select("item_id"), "item_id", "left_anti").select(
        "item_id", F.lit(None).cast("string").alias("consumed_id"), F.lit(None).cast(Q18).alias("factor"),
        F.lit("none").alias("kind"))
    return bounded_broadcast(direct.unionByName(bom).unionByName(none))


def consumption_rows(totals: DataFrame, item: DataFrame, item_component: DataFrame) -> DataFrame:
    """What each sale consumes, in one pass over the per-(sale, item) totals: non-recipe items themselves
    (``kind`` 'direct', items missing from the catalog included) and usable recipe rows (``kind`` 'bom', the
    component).  ``quantity`` is exact (8 decimals); round after summing."""
    keep = [c for c in totals.columns if c not in ("item_id", "quantity", "has_bom", "lines")]
    joined = totals.select(*keep, "item_id", "quantity").join(consumption_map(item, item_component), "item_id",
                                                              "left")
    joined = joined.filter(F.coalesce(F.col("kind"), F.lit("direct")) != "none")
    return joined.select(
        *keep, F.coalesce(F.col("consumed_id"), F.col("item_id")).alias("item_id"),
        F.coalesce(F.col("kind"), F.lit("direct")).alias("kind"),
        (F.col("quantity").cast(Q18) * F.coalesce(F.col("factor"), F.lit(1).cast(Q18))).cast(EXACT)
        .alias("quantity"))


class ConsumptionBasis:
    """Totals, recipe expansion and consumption rows for the given (already selected) sales.  Each part is
    planned on first use, so a query reading only the totals runs none of the recipe size checks."""

    def __init__(self, sales: DataFrame, sale_line: DataFrame, item: DataFrame, item_component: DataFrame):
        self._item, self._item_component = item, item_component
        self.totals = sale_item_totals(sales, sale_line, item)

    @cached_property
    def exploded(self) -> DataFrame:
        return explode_bom(self.totals, self._item_component, self._item)

    @cached_property
    def consumption(self) -> DataFrame:
        return consumption_rows(self.totals, self._item, self._item_component)


def consumption_basis(sales: DataFrame, sale_line: DataFrame, item: DataFrame,
                      item_component: DataFrame) -> ConsumptionBasis:
    """Totals, recipe expansion and consumption rows for the given (already selected) sales."""
    return ConsumptionBasis(sales, sale_line, item, item_component)


def branch_item_consumption(consumption: DataFrame) -> DataFrame:
    """Total consumed quantity and contributing sales per (branch, item)."""
    return (consumption.groupBy("branch_code", "item_id")
            .agg(round_qty(F.sum("quantity")).alias("quantity"),
                 F.count_distinct("sale_no").alias("sales")))


def branch_daily_consumption(consumption: DataFrame) -> DataFrame:
    """Consumed quantity per (branch, day, item), with the part consumed as sold items."""
    direct = F.when(F.col("kind") == "direct", F.col("quantity")).otherwise(F.lit(0))
    return (consumption.groupBy("branch_code", "txn_date", "item_id")
            .agg(round_qty(F.sum("quantity")).alias("quantity"),
                 round_qty(F.sum(direct)).alias("direct_quantity"),
                 F.count_distinct("sale_no").alias("sales")))


def sale_consumption(consumption: DataFrame) -> DataFrame:
    """Consumed quantity per (sale, item, kind)."""
    return (consumption.groupBy("sale_no", "branch_code", "txn_date", "item_id", "kind")
            .agg(round_qty(F.sum("quantity")).alias("quantity")))


def bom_adjustment_lines(exploded: DataFrame) -> DataFrame:
    """Lines of the recipe adjustments: one closed adjustment per sale with usable recipe rows, one credit line
    per such row numbered from 1 per sale in (item, entry) order.  Repeated components are not combined.

    The sales shuffle on ``sale_no`` for the numbering; a sale has only its own lines, so no group grows with
    the data set.
    """
    ok = exploded.filter(F.col("status") == "ok")
    w = Window.partitionBy("sale_no").orderBy("item_id", "entry_no")
    return ok.select(
        "sale_no", "branch_code", "txn_date",
        F.concat(F.col("sale_no"), F.lit(BOM_REMARK)).alias("remark"),
        F.lit(CLOSED).alias("status"), F.lit(ADJUSTMENT_SOURCE).alias("source_code"),
        F.row_number().over(w).cast("bigint").alias("line_no"),
        F.col("component_id").alias("item_id"),
        F.col("quantity").alias("credit_qty"),
        F.lit(0).cast(Q18).alias("debit_qty"),
    )


def bom_adjustment_headers(lines: DataFrame) -> DataFrame:
    """One header per sale that has adjustment lines."""
    return lines.select("sale_no", "branch_code", "txn_date", "remark", "status", "source_code").dropDuplicates(
        ["sale_no"])


def consumption_rejects(sale_line: DataFrame, sales: DataFrame, exploded: DataFrame) -> DataFrame:
    """Forward lines of the selected sales with no item, and skipped recipe rows, each with a reason."""
    lines = distinct_rows(sale_line.select("sale_no", "entry_no", "item_id", "sign"), "sale_line")
    no_item = (lines.filter((F.col("sign") == SOLD_SIGN) & (F.col("item_id").isNull() | (F.col("item_id") == "")))
               .join(sales.select("sale_no"), "sale_no", "left_semi")
               .select("sale_no", "entry_no", "item_id", F.lit(None).cast("string").alias("component_id"),
                       F.lit("no_item").alias("reason")))
    skipped = exploded.filter(F.col("status").isin("skipped", "no_recipe")).select(
        "sale_no", "entry_no", "item_id", "component_id",
        F.when(F.col("status") == "skipped", F.lit("skipped_recipe_row")).otherwise(F.lit("no_recipe"))
        .alias("reason"))
    return no_item.unionByName(skipped)
