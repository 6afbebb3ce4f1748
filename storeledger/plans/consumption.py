"""Queries about sales and the stock they consume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import consumption as C
from storeledger.operators import ledger as L
from storeledger.operators import margins as M
from storeledger.operators.capture import capture_sales, write_capture
from storeledger.operators.numbering import assign_document_numbers
from storeledger.plans.publishing import as_rows_of, publish, with_changes
from storeledger.session import new_run_folder
from storeledger.sources.snapshots import Changes, read_layers, read_snapshot_table
from storeledger.sources.tables import Tables, distinct_rows

RUN_TIME = "2025-01-01 00:00:00"  # stamped on captured sales
RUN_YEAR = "25"  # two-digit year of the run, used in new document numbers


def _open_sales(t: Tables) -> DataFrame:
    """Uncaptured, uncancelled sales with their branch (null when the prefix names no branch)."""
    sales = distinct_rows(C.open_sales(t.sale.select("sale_no", "txn_date", "status", "captured")), "sale")
    return C.with_branch(sales, t.branch)


def _open_basis(t: Tables) -> C.ConsumptionBasis:
    sales = _open_sales(t).select("sale_no", "txn_date", "branch_code")
    return C.consumption_basis(sales, t.sale_line, t.item, t.item_component)


def uncaptured_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales still waiting for stock capture, with the branch looked up from the sale number."""
    return _open_sales(Tables(spark, folder)).select("sale_no", "txn_date", "status", "branch_code", "branch_name")


def sale_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sold quantity per uncaptured sale and item over forward lines, with the item's recipe flag."""
    t = Tables(spark, folder)
    sales = _open_sales(t).select("sale_no")
    return C.sale_item_totals(sales, t.sale_line, t.item).select("sale_no", "item_id", "quantity", "has_bom",
                                                                 "lines")


def bom_explosion(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe items of uncaptured sales expanded one level into component quantities, with skipped rows."""
    b = _open_basis(Tables(spark, folder))
    return b.exploded.select("sale_no", "item_id", "entry_no", "component_id", "quantity", "status")


def direct_sale_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound movements of non-recipe items sold in uncaptured sales, with current stock figures."""
    t = Tables(spark, folder)
    b = _open_basis(t)
    return C.direct_sale_movements(b.totals, t.branch_stock)


def branch_item_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each item each branch consumed in the sales not yet captured (the flagship query)."""
    return C.branch_item_consumption(_open_basis(Tables(spark, folder)).consumption)


def bom_adjustment_documents(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Lines of the closed recipe adjustments, one adjustment per uncaptured sale with components; writes the adjustments and
    their lines with the numbers they get, which continue after those of earlier runs in the same ``history`` folder."""
    t = Tables(spark, folder, history)
    adjustments, adjustment_lines = t.written("adjustment"), t.written("adjustment_line")
    issued = read_layers(spark, adjustments) if adjustments else None
    lines = C.bom_adjustment_lines(_open_basis(t).exploded)
    lines = lines.select("sale_no", "branch_code", "txn_date", "remark", "status", "source_code", "line_no",
                         "item_id", "credit_qty", "debit_qty")

    def tables(rows: DataFrame) -> dict[str, DataFrame]:
        headers = numbered_adjustments(C.bom_adjustment_headers(rows), issued)
        numbers = headers.select("sale_no", "adjustment_no")
        return {"adjustment": Changes(headers, adjustments), "adjustment_line": Changes(rows.join(numbers, "sale_no").select(
            "adjustment_no", F.col("line_no").alias("entry_no"), "item_id", "credit_qty", "debit_qty"), adjustment_lines)}

    return publish(lines, "recipe_adjustments", tables, history)


def numbered_adjustments(headers: DataFrame, issued: DataFrame | None = None) -> DataFrame:
    """Adjustment headers with ``adjustment_no``, counted per branch prefix by date and sale after the ``issued`` ones."""
    return assign_document_numbers(headers.withColumn("prefix", F.substring("sale_no", 1, 4)), "prefix", ["txn_date", "sale_no"],
                                   RUN_YEAR, "adjustment_no", existing=issued).drop("prefix")


def document_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Adjustment numbers for the new recipe adjustments: branch prefix, run year, 6-digit sequence."""
    lines = C.bom_adjustment_lines(_open_basis(Tables(spark, folder)).exploded)
    return numbered_adjustments(C.bom_adjustment_headers(lines).select("sale_no", "txn_date")).select("sale_no", "adjustment_no")


def _closed_basis(t: Tables, days: Column | None = None) -> C.ConsumptionBasis:
    sales = t.sale if days is None else t.sale.where(days)
    sales = distinct_rows(C.closed_sales(sales.select("sale_no", "txn_date", "status")), "sale")
    sales = sales.select("sale_no", "txn_date", F.substring("sale_no", 1, 4).alias("branch_code"))
    return C.consumption_basis(sales, t.sale_line, t.item, t.item_component)


def closed_consumption(t: Tables, first_day: str, last_day: str) -> DataFrame:
    """What the completed sales of a period consumed (branch_code, item_id and exact quantity)."""
    days = F.col("txn_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return _closed_basis(t, days).consumption


def branch_daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Daily consumption per branch and item over all completed sales, recipe components included."""
    return C.branch_daily_consumption(_closed_basis(Tables(spark, folder)).consumption)


def usage_variance(spark: SparkSession, folder: str) -> DataFrame:
    """What each branch's sales should have used of every item in a month, and what its stock ledger says left: waste, theft, wrong recipes."""
    t = Tables(spark, folder)
    return M.usage_variance(_closed_basis(t).consumption, t.stock_ledger, t.item)


def menu_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, ingredient cost and margin of every item that each branch sold, to price and prune the menu."""
    t = Tables(spark, folder)
    sales = distinct_rows(C.closed_sales(t.sale.select("sale_no", "txn_date", "status")), "sale").drop("status")
    lines = t.clean("sale_line", "item_id", "sign", "quantity", "unit_price").where((F.col("sign") == C.SOLD_SIGN) & (F.col("item_id") != ""))
    return M.menu_margins(sales, lines, M.unit_costs(t.item, t.item_component))


def sales_consumption_capture(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Capture all uncaptured sales: write adjustments, ledger, captured flags and rejects as one snapshot, and return the
    consumption per sale, item and kind that was posted.

    Runs that share a ``history`` folder continue from each other: each starts from the tables as the last one left them."""
    t = Tables(spark, folder, history)
    adjustments = t.written("adjustment")
    run = capture_sales(t.sale, t.sale_line, t.item, t.item_component, t.branch, t.stock_ledger, RUN_TIME, RUN_YEAR,
                        read_layers(spark, adjustments) if adjustments else None)
    root = history or new_run_folder(spark, "sales_capture")
    base = {"stock_ledger": t.layers("stock_ledger"), "adjustment": adjustments, "adjustment_line": t.written("adjustment_line")}
    snapshot = write_capture(run, t.stock_ledger, root, base)
    return read_snapshot_table(spark, root, snapshot, "consumption").select(
        "sale_no", "branch_code", "txn_date", "item_id", "kind", "quantity")


def movement_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Post the direct movements of uncaptured sales: the new ledger rows, with the ledger, the stock master and the movements
    without a branch written as one snapshot."""
    t = Tables(spark, folder)
    movements = C.direct_sale_movements(_open_basis(t).totals, t.branch_stock)
    posted = L.post_movements(
        movements.filter(F.col("branch_code").isNotNull()).select(
            "branch_code", "item_id", "txn_date", F.col("sale_no").alias("source_no"),
            F.lit(0).cast("decimal(18,4)").alias("qty_in"), F.col("quantity_out").alias("qty_out")),
        t.stock_ledger)

    def tables(rows: DataFrame) -> dict[str, DataFrame]:
        last = rows.groupBy(*L.KEY).agg(F.max_by("on_hand", "ledger_no").alias("on_hand"), F.max("ledger_no").alias("ledger_no"))
        return {"stock_ledger": Changes(as_rows_of(rows, t.stock_ledger), t.layers("stock_ledger")),
                "branch_stock": with_changes(t.branch_stock, last, L.KEY, {"on_hand": "on_hand", "ledger_no": "ledger_no"}),
                "rejects": movements.filter(F.col("branch_code").isNull()).withColumn("reason", F.lit("no_branch"))}

    return publish(posted, "movement_posting", tables).select("branch_code", "item_id", "ledger_no", "txn_date", "source_no", "qty_in", "qty_out",
                         "on_hand")


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

OPEN_SALE_TOTALS_SQL = """
WITH s AS (
  SELECT DISTINCT sale_no, txn_date, status, captured FROM sale
  WHERE captured = false AND status IS NOT NULL AND status <> '3'
),
l AS (SELECT DISTINCT * FROM sale_line),
t AS (
  SELECT l.sale_no, l.item_id, sum(l.quantity)::DECIMAL(18,4) AS quantity, count(*) AS lines,
         coalesce(max(i.has_bom::INTEGER), 0) = 1 AS has_bom
  FROM l JOIN s ON s.sale_no = l.sale_no
  LEFT JOIN item i ON i.item_id = l.item_id
  WHERE l.sign = '+' AND l.item_id IS NOT NULL AND l.item_id <> ''
  GROUP BY l.sale_no, l.item_id
),
c AS (
  SELECT ic.item_id, ic.entry_no, ic.component_id, ic.quantity AS recipe_qty,
         ic.quantity IS NOT NULL AND EXISTS (SELECT 1 FROM item k WHERE k.item_id = ic.component_id) AS usable
  FROM item_component ic
),
cons AS (
  SELECT t.sale_no, t.item_id, 'direct' AS kind, t.quantity::DECIMAL(38,8) AS q FROM t WHERE NOT t.has_bom
  UNION ALL
  SELECT t.sale_no, c.component_id, 'bom', t.quantity * c.recipe_qty
  FROM t JOIN c ON c.item_id = t.item_id WHERE t.has_bom AND c.usable
)
"""

UNCAPTURED_SALES_SQL = """
SELECT s.sale_no, s.txn_date, s.status, b.branch_code, b.name AS branch_name
FROM (SELECT DISTINCT sale_no, txn_date, status, captured FROM sale) s
LEFT JOIN branch b ON b.branch_code = substr(s.sale_no, 1, 4)
WHERE s.captured = false AND s.status <> '3'
"""

SALE_ITEM_TOTALS_SQL = OPEN_SALE_TOTALS_SQL + """
SELECT sale_no, item_id, quantity, has_bom, lines FROM t
"""

BOM_EXPLOSION_SQL = OPEN_SALE_TOTALS_SQL + """
SELECT t.sale_no, t.item_id, c.entry_no, c.component_id,
       CASE WHEN c.usable THEN round(t.quantity * c.recipe_qty, 4) END AS quantity,
       CASE WHEN c.entry_no IS NULL THEN 'no_recipe' WHEN c.usable THEN 'ok' ELSE 'skipped' END AS status
FROM t LEFT JOIN c ON c.item_id = t.item_id
WHERE t.has_bom
"""

DIRECT_SALE_MOVEMENTS_SQL = OPEN_SALE_TOTALS_SQL + """
SELECT t.sale_no, b.branch_code, t.item_id, s.txn_date, t.quantity AS quantity_out,
       coalesce(bs.on_hand, 0) AS on_hand, coalesce(bs.reserved, 0) AS reserved,
       coalesce(bs.back_order, 0) AS back_order, coalesce(bs.ledger_no, 0) AS last_ledger_no
FROM t JOIN s ON s.sale_no = t.sale_no
LEFT JOIN branch b ON b.branch_code = substr(t.sale_no, 1, 4)
LEFT JOIN branch_stock bs ON bs.branch_code = b.branch_code AND bs.item_id = t.item_id
WHERE NOT t.has_bom
"""

BRANCH_ITEM_CONSUMPTION_SQL = OPEN_SALE_TOTALS_SQL + """
SELECT b.branch_code, cons.item_id, round(sum(cons.q), 4) AS quantity, count(DISTINCT cons.sale_no) AS sales
FROM cons LEFT JOIN branch b ON b.branch_code = substr(cons.sale_no, 1, 4)
GROUP BY b.branch_code, cons.item_id
"""

SALE_CONSUMPTION_SQL = OPEN_SALE_TOTALS_SQL + """
SELECT cons.sale_no, b.branch_code, s.txn_date, cons.item_id, cons.kind, round(sum(cons.q), 4) AS quantity
FROM cons JOIN s ON s.sale_no = cons.sale_no
LEFT JOIN branch b ON b.branch_code = substr(cons.sale_no, 1, 4)
GROUP BY cons.sale_no, b.branch_code, s.txn_date, cons.item_id, cons.kind
"""

BOM_ADJUSTMENT_LINES_SQL = OPEN_SALE_TOTALS_SQL + """
SELECT t.sale_no, b.branch_code, s.txn_date, t.sale_no || ' BOM Utility' AS remark, '2' AS status,
       'SO' AS source_code,
       row_number() OVER (PARTITION BY t.sale_no ORDER BY t.item_id, c.entry_no) AS line_no,
       c.component_id AS item_id, round(t.quantity * c.recipe_qty, 4) AS credit_qty, 0::DECIMAL(18,4) AS debit_qty
FROM t JOIN c ON c.item_id = t.item_id AND c.usable
JOIN s ON s.sale_no = t.sale_no
LEFT JOIN branch b ON b.branch_code = substr(t.sale_no, 1, 4)
WHERE t.has_bom
"""

ADJUSTMENT_NUMBERS_SQL = OPEN_SALE_TOTALS_SQL + """
, h AS (
  SELECT DISTINCT t.sale_no, s.txn_date FROM t JOIN c ON c.item_id = t.item_id AND c.usable
  JOIN s ON s.sale_no = t.sale_no WHERE t.has_bom
)
SELECT sale_no, substr(sale_no, 1, 4) || '25' ||
       lpad(CAST(row_number() OVER (PARTITION BY substr(sale_no, 1, 4) ORDER BY txn_date, sale_no) AS VARCHAR), 6, '0')
       AS adjustment_no
FROM h
"""

CLOSED_CONSUMPTION_SQL = """
WITH s AS (SELECT DISTINCT sale_no, txn_date FROM sale WHERE status = '2'),
l AS (SELECT DISTINCT * FROM sale_line),
t AS (
  SELECT l.sale_no, l.item_id, sum(l.quantity)::DECIMAL(18,4) AS quantity,
         coalesce(max(i.has_bom::INTEGER), 0) = 1 AS has_bom
  FROM l JOIN s ON s.sale_no = l.sale_no LEFT JOIN item i ON i.item_id = l.item_id
  WHERE l.sign = '+' AND l.item_id IS NOT NULL AND l.item_id <> ''
  GROUP BY l.sale_no, l.item_id
),
cons AS (
  SELECT t.sale_no, t.item_id, t.quantity::DECIMAL(38,8) AS q, true AS direct FROM t WHERE NOT t.has_bom
  UNION ALL
  SELECT t.sale_no, ic.component_id, t.quantity * ic.quantity, false
  FROM t JOIN item_component ic ON ic.item_id = t.item_id
  WHERE t.has_bom AND ic.quantity IS NOT NULL AND ic.component_id IN (SELECT item_id FROM item)
)
"""

BRANCH_DAILY_CONSUMPTION_SQL = CLOSED_CONSUMPTION_SQL + """
SELECT substr(cons.sale_no, 1, 4) AS branch_code, s.txn_date, cons.item_id,
       round(sum(cons.q), 4) AS quantity,
       round(sum(CASE WHEN cons.direct THEN cons.q ELSE 0 END), 4) AS direct_quantity,
       count(DISTINCT cons.sale_no) AS sales
FROM cons JOIN s ON s.sale_no = cons.sale_no
GROUP BY 1, 2, 3
"""

MOVEMENT_POSTING_SQL = OPEN_SALE_TOTALS_SQL + """
, mv AS (
  SELECT t.sale_no, b.branch_code, t.item_id, s.txn_date, t.quantity AS qty_out
  FROM t JOIN s ON s.sale_no = t.sale_no
  JOIN branch b ON b.branch_code = substr(t.sale_no, 1, 4)
  WHERE NOT t.has_bom
),
fresh AS (
  SELECT * FROM mv WHERE NOT EXISTS (
    SELECT 1 FROM stock_ledger sl
    WHERE sl.branch_code = mv.branch_code AND sl.item_id = mv.item_id AND sl.source_no = mv.sale_no)
),
last AS (
  SELECT branch_code, item_id, max(ledger_no) AS last_no, arg_max(on_hand, ledger_no) AS last_on_hand
  FROM stock_ledger GROUP BY branch_code, item_id
)
SELECT f.branch_code, f.item_id,
       coalesce(last.last_no, 0) + row_number() OVER w AS ledger_no,
       f.txn_date, f.sale_no AS source_no, 0::DECIMAL(18,4) AS qty_in, f.qty_out,
       coalesce(last.last_on_hand, 0) - sum(f.qty_out) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS on_hand
FROM fresh f LEFT JOIN last ON last.branch_code = f.branch_code AND last.item_id = f.item_id
WINDOW w AS (PARTITION BY f.branch_code, f.item_id ORDER BY f.txn_date, f.sale_no)
"""

USAGE_VARIANCE_SQL = CLOSED_CONSUMPTION_SQL + """
, expected AS (
  SELECT substr(cons.sale_no, 1, 4) AS branch_code, date_trunc('month', s.txn_date)::DATE AS month, cons.item_id, round(sum(cons.q), 4) AS q
  FROM cons JOIN s ON s.sale_no = cons.sale_no GROUP BY 1, 2, 3
),
actual AS (
  SELECT branch_code, date_trunc('month', txn_date)::DATE AS month, item_id, sum(qty_out - qty_in) AS q
  FROM stock_ledger WHERE lower(trim(source_code)) IN ('sold', 'adjs') GROUP BY 1, 2, 3
),
both_sides AS (
  SELECT branch_code, month, item_id, coalesce(e.q, 0)::DECIMAL(28,4) AS expected, coalesce(a.q, 0)::DECIMAL(28,4) AS actual
  FROM expected e FULL JOIN actual a USING (branch_code, month, item_id)
)
SELECT b.*, actual - expected AS variance, round((actual - expected)::DECIMAL(20,4) * i.unit_price, 2) AS value
FROM both_sides b LEFT JOIN item i ON i.item_id = b.item_id
"""

MENU_PROFITABILITY_SQL = """
WITH cost AS (
  SELECT i.item_id, CASE WHEN i.has_bom THEN coalesce((
           SELECT sum(ic.quantity * c.unit_price) FROM item_component ic JOIN item c ON c.item_id = ic.component_id WHERE ic.item_id = i.item_id
         ), i.unit_price) ELSE i.unit_price END AS unit_cost
  FROM item i
),
sold AS (
  SELECT substr(l.sale_no, 1, 4) AS branch_code, date_trunc('month', s.txn_date)::DATE AS month, l.item_id, sum(l.quantity) AS quantity,
         round(sum(l.quantity * l.unit_price), 2) AS revenue
  FROM (SELECT DISTINCT * FROM sale_line) l JOIN (SELECT DISTINCT sale_no, txn_date FROM sale WHERE status = '2') s ON s.sale_no = l.sale_no
  WHERE l.sign = '+' AND l.item_id <> '' GROUP BY 1, 2, 3
)
SELECT sold.*, round(quantity::DECIMAL(17,4) * unit_cost::DECIMAL(20,6), 2) AS cost,
       revenue - round(quantity::DECIMAL(17,4) * unit_cost::DECIMAL(20,6), 2) AS margin
FROM sold LEFT JOIN cost ON cost.item_id = sold.item_id
"""
