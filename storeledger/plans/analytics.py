"""Sales analytics queries over all completed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import analytics as A
from storeledger.operators import consumption as C
from storeledger.operators import forecast as FC
from storeledger.sources.tables import Tables, distinct_rows

TRAIN_START, TRAIN_END = "2023-01-01", "2024-12-03"
HORIZON_START, HORIZON_END = "2024-12-04", "2024-12-31"


def closed_totals(t: Tables) -> DataFrame:
    """Per (sale, item) forward totals of completed sales, with the branch prefix and sale date."""
    sales = distinct_rows(C.closed_sales(t.sale.select("sale_no", "txn_date", "status")), "sale")
    sales = sales.select("sale_no", "txn_date", F.substring("sale_no", 1, 4).alias("branch_code"))
    return C.sale_item_totals(sales, t.sale_line, t.item)


def top_selling_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling items of each branch in each calendar month."""
    return A.top_selling_items(closed_totals(Tables(spark, folder)))


def distinct_items_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different items each branch sold per day."""
    return A.distinct_items_estimate(closed_totals(Tables(spark, folder)))


def multi_level_bom_explosion(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipe item expanded through nested recipes to leaf components."""
    t = Tables(spark, folder)
    return A.multi_level_bom(t.item, t.item_component)


def menu_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Items that guests buy together in at least 0.1 % of all completed sales, for combo meals and promotions."""
    t = Tables(spark, folder)
    sales = C.closed_sales(t.sale.select("sale_no", "status"))
    return A.item_affinity(A.baskets(sales, C.forward_lines(t.sale_line)))


def daily_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sold quantity per branch and item forecast for the last four weeks from the earlier history."""
    actuals = FC.daily_actuals(closed_totals(Tables(spark, folder)))
    return FC.demand_forecast(actuals, TRAIN_START, TRAIN_END, HORIZON_START, HORIZON_END)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

TOP_SELLING_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT sale_no, txn_date FROM sale WHERE status = '2'),
l AS (SELECT DISTINCT * FROM sale_line WHERE sign = '+' AND item_id IS NOT NULL AND item_id <> ''),
g AS (
  SELECT substr(s.sale_no, 1, 4) AS branch_code, CAST(date_trunc('month', s.txn_date) AS DATE) AS month, l.item_id,
         sum(l.quantity) AS quantity, count(DISTINCT s.sale_no) AS sales
  FROM l JOIN s ON s.sale_no = l.sale_no GROUP BY 1, 2, 3
)
SELECT branch_code, month, rank, item_id, quantity, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_code, month ORDER BY quantity DESC, item_id) AS rank FROM g)
WHERE rank <= 10
"""

MULTI_LEVEL_BOM_SQL = """
WITH RECURSIVE r AS (
  SELECT item_id FROM item WHERE has_bom AND item_id IN (SELECT item_id FROM item_component)
),
e AS (SELECT item_id AS parent, component_id AS child, quantity AS q FROM item_component WHERE quantity IS NOT NULL),
p(top, node, qty, depth, path) AS (
  SELECT e.parent, e.child, CAST(e.q AS DECIMAL(38,18)), 1, [e.parent] FROM e JOIN r ON r.item_id = e.parent
  UNION ALL
  SELECT p.top, e.child, CAST(p.qty * e.q AS DECIMAL(38,18)), p.depth + 1, list_append(p.path, p.node)
  FROM p JOIN e ON e.parent = p.node
  WHERE p.node IN (SELECT item_id FROM r) AND NOT list_contains(p.path, p.node) AND p.depth < 20
),
cyc AS (
  SELECT DISTINCT top FROM p
  WHERE p.node IN (SELECT item_id FROM r) AND (list_contains(p.path, p.node) OR p.depth >= 20)
)
SELECT p.top AS item_id, p.node AS leaf_id, round(sum(p.qty), 8) AS quantity, max(p.depth) AS depth,
       p.top IN (SELECT top FROM cyc) AS cycle
FROM p WHERE p.node NOT IN (SELECT item_id FROM r)
GROUP BY p.top, p.node
"""

MENU_AFFINITY_SQL = """
WITH basket AS (
  SELECT DISTINCT l.sale_no, l.item_id FROM sale_line l JOIN sale s ON s.sale_no = l.sale_no
  WHERE s.status = '2' AND l.sign = '+' AND l.item_id <> ''
),
total AS (SELECT count(DISTINCT sale_no) AS n FROM basket),
single AS (SELECT item_id, count(*) AS n FROM basket GROUP BY item_id),
pair AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets FROM basket a JOIN basket b ON b.sale_no = a.sale_no AND a.item_id < b.item_id
  GROUP BY 1, 2
)
SELECT item_a, item_b, baskets, a.n AS baskets_a, b.n AS baskets_b, (baskets * total.n)::DOUBLE / (a.n * b.n) AS lift
FROM pair JOIN single a ON a.item_id = item_a JOIN single b ON b.item_id = item_b CROSS JOIN total
WHERE baskets * 1000 >= total.n
"""
