"""Stock-on-hand, warehouse clearing, transfer posting and transfer recosting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.operators import replenishment as R
from storeledger.operators import transfers as T
from storeledger.operators.ledger import KEY, moved_stock
from storeledger.operators.numbering import assign_document_numbers
from storeledger.operators.stock_close import RECEIVED
from storeledger.plans.consumption import RUN_TIME, RUN_YEAR, closed_consumption
from storeledger.plans.publishing import as_rows_of, publish, with_changes
from storeledger.sources.snapshots import Changes
from storeledger.sources.tables import Tables

REFILL_FROM, REFILL_TO = "2024-12-04", "2024-12-31"  # the four weeks whose use stores are refilled for
RECOST_SINCE = "2024-06-01"
RECOST_ORIGINS = ["W"]  # transfer-number prefixes of the warehouses whose transfers are recosted


def stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Every branch's items with positive stock and their catalog attributes (all item types)."""
    t = Tables(spark, folder)
    return T.stock_on_hand(t.item, t.branch_stock, item_types=[])


def transfer_all_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the draft transfers that empty each warehouse into its assigned store; writes the transfers, numbered after each
    warehouse's last one, and their lines."""
    t = Tables(spark, folder)
    on_hand = T.stock_on_hand(t.item, t.branch_stock)

    def tables(lines: DataFrame) -> dict[str, DataFrame]:
        drafts = assign_document_numbers(lines.select("origin", "destination", "status").distinct(), "origin", ["destination"],
                                         RUN_YEAR, "transfer_no", existing=t.transfer)
        now = F.lit(RUN_TIME).cast("timestamp_ntz")
        drafts = drafts.select("transfer_no", F.col("origin").alias("branch_code"), "destination", "status",
                               now.cast("date").alias("txn_date"), now.alias("modified_at"))
        new = lines.join(drafts.select("transfer_no", F.col("branch_code").alias("origin"), "modified_at"), "origin")
        new = new.withColumnRenamed("line_no", "entry_no")
        return {"transfer": t.transfer.unionByName(as_rows_of(drafts, t.transfer)),
                "transfer_line": t.transfer_line.unionByName(as_rows_of(new, t.transfer_line))}

    return publish(T.transfer_all_stock(on_hand, T.warehouse_routes(t.branch)), "transfer_all_stock", tables)


def stale_orders(orders: DataFrame, receipts: DataFrame, as_of: str, days: int) -> DataFrame:
    """Cancel the purchase orders that stayed open and unreceived for ``days``; writes the orders with their new status and
    remark."""
    return publish(T.cancel_stale_orders(orders, receipts, as_of, days), "stale_orders", lambda rows: {
        "purchase_order": with_changes(orders, rows, ["order_no"], {"status": "new_status", "remark": "new_remark"})})


def store_replenishment(spark: SparkSession, folder: str) -> DataFrame:
    """What every store gets from which warehouse to last another four weeks, and what must be bought.  Writes one open transfer
    per origin and destination with its lines, and the purchase list."""
    t = Tables(spark, folder)
    stores = t.branch.where("active and branch_code like 'B%'").select("branch_code")
    used = closed_consumption(t, REFILL_FROM, REFILL_TO)
    needs = R.store_needs(used, stores, t.branch_stock, t.transfer, t.transfer_line)
    offers = R.warehouse_offers(t.branch_stock, t.branch.where("branch_code like 'W%'").select("branch_code"))

    def tables(rows: DataFrame) -> dict[str, DataFrame | Changes]:
        sent = rows.where("origin is not null")
        heads = assign_document_numbers(sent.select("origin", "destination").distinct(), "origin", ["destination"], RUN_YEAR, "transfer_no", existing=t.transfer)
        now = F.lit(RUN_TIME).cast("timestamp_ntz")
        heads = heads.select("transfer_no", F.col("origin").alias("branch_code"), "destination", F.lit(T.OPEN).alias("status"),
                             now.cast("date").alias("txn_date"), now.alias("modified_at"))
        lines = sent.join(heads.select("transfer_no", F.col("branch_code").alias("origin"), "destination", "modified_at"), ["origin", "destination"])
        lines = lines.withColumn("entry_no", F.row_number().over(Window.partitionBy("transfer_no").orderBy("item_id")))
        return {"transfer": Changes(as_rows_of(heads, t.transfer), t.layers("transfer")),
                "transfer_line": Changes(as_rows_of(lines, t.transfer_line), t.layers("transfer_line")),
                "purchase_list": rows.where("origin is null").drop("origin")}

    return publish(R.allocate(needs, offers), "store_replenishment", tables)


def transfer_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Pending transfers posted on their own date, or voided when they have no lines."""
    t = Tables(spark, folder)

    def tables(posted: DataFrame) -> dict[str, DataFrame]:
        moved = T.post_transfers_to_ledger(posted, t.transfer_line, t.stock_ledger)
        moved = moved.withColumn("source_code", F.lit(RECEIVED)).checkpoint()  # both tables below read these rows
        return {"transfer": with_changes(t.transfer, posted, ["transfer_no"], {"status": "new_status"}),
                "stock_ledger": Changes(as_rows_of(moved, t.stock_ledger), t.layers("stock_ledger")),
                "branch_stock": Changes(moved_stock(t.branch_stock, moved, add=True), t.layers("branch_stock"), tuple(KEY))}

    return publish(T.post_pending_transfers(t.transfer, t.transfer_line), "transfer_posting", tables)


def transfer_ledger_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Destination ledger rows that posting the pending transfers appends."""
    t = Tables(spark, folder)
    posted = T.post_pending_transfers(t.transfer, t.transfer_line)
    return T.post_transfers_to_ledger(posted, t.transfer_line, t.stock_ledger).select(
        "branch_code", "item_id", "ledger_no", "txn_date", "source_no", "qty_in", "qty_out", "on_hand")


def transfer_recosting(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of recent warehouse transfers repriced at the current item cost."""
    t = Tables(spark, folder)
    sel = T.selected_for_recosting(t.transfer, t.branch, RECOST_SINCE, RECOST_ORIGINS)
    lines = publish(T.recost_transfer_lines(sel, t.transfer_line, t.item), "transfer_recosting", lambda rows: {
        "transfer_line": with_changes(t.transfer_line, rows.where("recosted").withColumn("now", F.lit(RUN_TIME).cast("timestamp_ntz")),
                                      ["transfer_no", "entry_no"], {"cost": "new_cost", "modified_at": "now"}),
        "transfer": with_changes(t.transfer, T.recost_transfer_totals(sel, rows), ["transfer_no"], {"total": "new_total"})})
    return lines.select("transfer_no", "entry_no", "item_id", "old_cost", "new_cost", "recosted")


def transfer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New totals of the recosted transfers."""
    t = Tables(spark, folder)
    sel = T.selected_for_recosting(t.transfer, t.branch, RECOST_SINCE, RECOST_ORIGINS)
    return T.recost_transfer_totals(sel, T.recost_transfer_lines(sel, t.transfer_line, t.item))


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

STOCK_ON_HAND_SQL = """
SELECT bs.branch_code, bs.item_id, bs.on_hand, coalesce(bs.ledger_no, 0) AS ledger_no, i.barcode, i.description,
       i.brand_id, i.model_id, i.item_type, i.measure_id
FROM branch_stock bs JOIN item i ON i.item_id = bs.item_id
WHERE bs.on_hand > 0
"""

TRANSFER_ALL_STOCK_SQL = """
WITH dest AS (SELECT min(branch_code) AS destination FROM branch WHERE branch_code LIKE 'B%' AND active),
soh AS (""" + STOCK_ON_HAND_SQL + """)
SELECT soh.branch_code AS origin, dest.destination, '0' AS status,
       row_number() OVER (PARTITION BY soh.branch_code ORDER BY soh.item_id) AS line_no,
       soh.item_id, soh.on_hand AS quantity
FROM soh JOIN branch w ON w.branch_code = soh.branch_code AND w.branch_code LIKE 'W%'
CROSS JOIN dest WHERE dest.destination IS NOT NULL
"""

TRANSFER_POSTING_SQL = """
SELECT t.transfer_no, t.destination, t.txn_date,
       CASE WHEN count(l.transfer_no) > 0 THEN '2' ELSE '4' END AS new_status,
       count(l.transfer_no) AS lines, coalesce(sum(l.quantity), 0) AS quantity
FROM transfer t LEFT JOIN transfer_line l ON l.transfer_no = t.transfer_no
WHERE t.status NOT IN ('2', '3', '4')
GROUP BY t.transfer_no, t.destination, t.txn_date
"""

STORE_REPLENISHMENT_SQL = """
WITH s AS (SELECT DISTINCT sale_no FROM sale WHERE status = '2' AND txn_date BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'),
l AS (SELECT DISTINCT * FROM sale_line),
t AS (
  SELECT l.sale_no, l.item_id, sum(l.quantity)::DECIMAL(18,4) AS quantity, coalesce(max(i.has_bom::INTEGER), 0) = 1 AS has_bom
  FROM l JOIN s ON s.sale_no = l.sale_no LEFT JOIN item i ON i.item_id = l.item_id
  WHERE l.sign = '+' AND l.item_id IS NOT NULL AND l.item_id <> '' GROUP BY l.sale_no, l.item_id
),
cons AS (
  SELECT substr(sale_no, 1, 4) AS branch_code, item_id, quantity::DECIMAL(38,8) AS q FROM t WHERE NOT has_bom
  UNION ALL
  SELECT substr(t.sale_no, 1, 4), ic.component_id, t.quantity * ic.quantity FROM t JOIN item_component ic ON ic.item_id = t.item_id
  WHERE t.has_bom AND ic.quantity IS NOT NULL AND ic.component_id IN (SELECT item_id FROM item)
),
used AS (SELECT branch_code, item_id, round(sum(q), 4) AS q FROM cons GROUP BY 1, 2),
coming AS (
  SELECT tr.destination AS branch_code, tl.item_id, sum(tl.quantity) AS q FROM transfer tr JOIN transfer_line tl ON tl.transfer_no = tr.transfer_no
  WHERE tr.status NOT IN ('2', '3', '4') GROUP BY 1, 2
),
need AS (
  SELECT u.branch_code, u.item_id, u.q - coalesce(bs.on_hand, 0) - coalesce(c.q, 0) AS need FROM used u
  JOIN branch b ON b.branch_code = u.branch_code AND b.active AND b.branch_code LIKE 'B%'
  LEFT JOIN branch_stock bs ON bs.branch_code = u.branch_code AND bs.item_id = u.item_id
  LEFT JOIN coming c ON c.branch_code = u.branch_code AND c.item_id = u.item_id
),
n AS (SELECT *, sum(need) OVER (PARTITION BY item_id ORDER BY need DESC, branch_code) AS high FROM need WHERE need > 0),
o AS (
  SELECT bs.branch_code, bs.item_id, bs.on_hand - bs.reserved AS offer,
         sum(bs.on_hand - bs.reserved) OVER (PARTITION BY bs.item_id ORDER BY bs.branch_code) AS high
  FROM branch_stock bs JOIN branch b ON b.branch_code = bs.branch_code AND b.branch_code LIKE 'W%' WHERE bs.on_hand - bs.reserved > 0
),
served AS (
  SELECT o.branch_code AS origin, n.branch_code AS destination, n.item_id, least(n.high, o.high) - greatest(n.high - n.need, o.high - o.offer) AS quantity, n.need
  FROM n JOIN o ON o.item_id = n.item_id AND o.high - o.offer < n.high AND n.high - n.need < o.high
)
SELECT * FROM served
UNION ALL
SELECT NULL, n.branch_code, n.item_id, n.need - coalesce(sum(s.quantity), 0), n.need
FROM n LEFT JOIN served s ON s.destination = n.branch_code AND s.item_id = n.item_id
GROUP BY n.branch_code, n.item_id, n.need HAVING n.need > coalesce(sum(s.quantity), 0)
"""

TRANSFER_LEDGER_POSTING_SQL = """
WITH posted AS (
  SELECT t.transfer_no, t.destination, t.txn_date FROM transfer t
  WHERE t.status IS NOT NULL AND t.status NOT IN ('2', '3', '4') AND t.destination IS NOT NULL
    AND EXISTS (SELECT 1 FROM transfer_line l WHERE l.transfer_no = t.transfer_no)
),
mv AS (
  SELECT p.destination AS branch_code, l.item_id, p.txn_date, p.transfer_no AS source_no, l.entry_no,
         l.quantity::DECIMAL(18,4) AS qty_in
  FROM posted p JOIN transfer_line l ON l.transfer_no = p.transfer_no
  WHERE l.item_id IS NOT NULL
),
fresh AS (
  SELECT * FROM mv WHERE NOT EXISTS (
    SELECT 1 FROM stock_ledger sl
    WHERE sl.branch_code = mv.branch_code AND sl.item_id = mv.item_id AND sl.source_no = mv.source_no)
),
last AS (
  SELECT branch_code, item_id, max(ledger_no) AS last_no, arg_max(on_hand, ledger_no) AS last_on_hand
  FROM stock_ledger GROUP BY branch_code, item_id
)
SELECT f.branch_code, f.item_id, coalesce(last.last_no, 0) + row_number() OVER w AS ledger_no,
       f.txn_date, f.source_no, f.qty_in, 0::DECIMAL(18,4) AS qty_out,
       (coalesce(last.last_on_hand, 0) + sum(coalesce(f.qty_in, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(18,4)
         AS on_hand
FROM fresh f LEFT JOIN last ON last.branch_code = f.branch_code AND last.item_id = f.item_id
WINDOW w AS (PARTITION BY f.branch_code, f.item_id
             ORDER BY f.txn_date NULLS FIRST, f.source_no NULLS FIRST, f.entry_no NULLS FIRST, f.qty_in NULLS FIRST)
"""

_RECOST_SELECTED_SQL = """
WITH sel AS (
  SELECT * FROM transfer
  WHERE txn_date >= DATE '2024-06-01' AND status <> '3' AND transfer_no LIKE 'W%'
    AND destination IN (SELECT branch_code FROM branch)
)
"""

TRANSFER_RECOSTING_SQL = _RECOST_SELECTED_SQL + """
SELECT l.transfer_no, l.entry_no, l.item_id, l.cost AS old_cost,
       CASE WHEN i.item_id IS NOT NULL THEN i.unit_price ELSE l.cost END AS new_cost,
       i.item_id IS NOT NULL AS recosted
FROM transfer_line l JOIN sel ON sel.transfer_no = l.transfer_no
LEFT JOIN item i ON i.item_id = l.item_id
"""

TRANSFER_TOTALS_SQL = _RECOST_SELECTED_SQL + """
SELECT sel.transfer_no, sel.total AS old_total,
       round(coalesce((SELECT sum(i.unit_price * l.quantity) FROM transfer_line l JOIN item i ON i.item_id = l.item_id
                       WHERE l.transfer_no = sel.transfer_no), 0), 2) AS new_total,
       (SELECT count(*) FROM transfer_line l JOIN item i ON i.item_id = l.item_id
        WHERE l.transfer_no = sel.transfer_no) AS known_lines
FROM sel
"""
