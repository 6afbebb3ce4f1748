"""Queries that maintain the stock ledger and the stock master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import ledger as L
from storeledger.operators import stockouts
from storeledger.operators.costing import cost_of_sales
from storeledger.plans.publishing import as_rows_of, publish, with_changes
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.snapshots import Changes, read_layers
from storeledger.sources.tables import Tables

REALIGN_AS_OF = "2023-01-01"  # the day the restarted ledgers begin
REPAIR_AFTER = "2023-06-30"  # beginning dates later than this are checked against the first receipt
EXPIRY_AS_OF, EXPIRY_DAYS = "2024-12-31", 30
STOCKOUTS_AS_OF = "2024-12-31"  # balances hold until this day at the latest
PROVISION_AS_OF = "2025-01-01"  # acquisition and beginning date of provisioned stock rows


def _with_new_on_hand(t: Tables, balances: DataFrame, job: str) -> DataFrame:
    """Publish the stock master and the ledger with the recomputed balances of the listed keys."""
    def tables(rows: DataFrame) -> dict[str, DataFrame | Changes]:
        stock, ledger = (table.join(rows.select(*L.KEY), L.KEY, "left_semi").select(*table.columns) for table in (t.branch_stock, t.stock_ledger))
        return {"branch_stock": with_changes(t.branch_stock, rows, L.KEY, {"on_hand": "new_on_hand"}),
                "stock_ledger": Changes(L.changed_balances(stock, ledger), t.layers("stock_ledger"), (*L.KEY, "ledger_no"))}

    return publish(balances, job, tables)


def on_hand_recalculation(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed on-hand per stock row from its opening quantity and the ledger after its beginning date."""
    t = Tables(spark, folder)
    return _with_new_on_hand(t, L.recalculated_on_hand(t.branch_stock, t.stock_ledger), "on_hand_recalculation")


def ledger_running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted ledger row with its stored on-hand and the running on-hand recomputed from the opening
    quantity: the per-row output of the recalculation."""
    t = Tables(spark, folder)
    ledger = t.stock_ledger.withColumn("old_on_hand", F.col("on_hand").cast(L.Q18))
    return L.rebalanced_ledger(t.branch_stock, ledger).select(
        *L.KEY, "ledger_no", "txn_date", "source_no", "qty_in", "qty_out", "old_on_hand", "on_hand")


def monthly_stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Closing on-hand per branch and item at each month end, valued at the item's unit price."""
    t = Tables(spark, folder)
    return L.month_end_positions(t.branch_stock, t.stock_ledger, t.item)


def on_hand_realignment(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed on-hand for the keys whose ledger restarted on the realignment day."""
    t = Tables(spark, folder)
    keys = L.restarted_keys(t.branch_stock, t.stock_ledger, REALIGN_AS_OF)
    stock = t.branch_stock.join(keys, L.KEY, "left_semi")
    balances = L.recalculated_on_hand(stock, t.stock_ledger.join(keys, L.KEY, "left_semi"))
    return _with_new_on_hand(t, balances, "on_hand_realignment")


def ledger_archiving(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows moved to an empty history ledger, renumbered per key."""
    t = Tables(spark, folder)
    archived, live = L.archive_ledger(t.branch_stock, t.stock_ledger)
    moved = publish(archived, "ledger_archiving", lambda rows: {"stock_ledger": live, "stock_ledger_history": rows})
    return moved.select("branch_code", "item_id", "ledger_no", "history_no", "txn_date", "qty_in", "qty_out")


def beginning_date_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Beginning dates after the cut-off pulled back to the day before the first stock receipt."""
    t = Tables(spark, folder)
    return publish(L.fix_beginning_dates(t.branch_stock, t.stock_ledger, REPAIR_AFTER), "beginning_date_repair",
                   lambda rows: {"branch_stock": L.apply_new_dates(t.branch_stock, rows)})


def beginning_date_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing beginning dates filled from the first stock receipt."""
    t = Tables(spark, folder)
    return publish(L.fill_beginning_dates(t.branch_stock, t.stock_ledger), "beginning_date_fill",
                   lambda rows: {"branch_stock": L.apply_new_dates(t.branch_stock, rows)})


def branch_stock_provisioning(spark: SparkSession, folder: str) -> DataFrame:
    """Missing stock rows of active stores for canonical items and components of new recipe items."""
    t = Tables(spark, folder)
    rows = L.provision_branch_stock(t.branch, t.item, t.item_component, t.branch_stock, as_of=PROVISION_AS_OF)
    added = publish(rows, "branch_stock_provisioning", lambda new: {
        "branch_stock": t.branch_stock.unionByName(as_rows_of(new, t.branch_stock))})
    return added.select("branch_code", "item_id", "reason", "acquired_on", "begin_date", "on_hand")


def sub_unit_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Items to flag as having sub-units: component rows but neither flag set."""
    t = Tables(spark, folder)
    return publish(L.tag_sub_units(t.item, t.item_component), "sub_unit_tagging",
                   lambda rows: {"item": L.set_flag(t.item, rows, "has_sub_unit")})


def listed_sub_unit_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Listed raw-material items, stocked and with component rows, to flag as having sub-units."""
    t = Tables(spark, folder)
    return publish(L.tag_listed_sub_units(t.item, t.item_component, t.branch_stock), "listed_sub_unit_tagging",
                   lambda rows: {"item": L.set_flag(t.item, rows, "has_sub_unit")})


def ledger_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose stock master disagrees with the ledger, for stock-count review."""
    t = Tables(spark, folder)
    return L.ledger_balance_audit(t.branch_stock, t.stock_ledger)


def expiring_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock that has expired or will within 30 days, by the delivery it came from, to use it up or write it off."""
    t = Tables(spark, folder)
    return L.expiring_stock(t.branch_stock, t.stock_ledger, EXPIRY_AS_OF, EXPIRY_DAYS)


def stockout_losses(spark: SparkSession, folder: str) -> DataFrame:
    """When each branch had run out of an item, for how long, and the sales it probably lost, to set better stock levels."""
    t = Tables(spark, folder)
    return stockouts.stockout_losses(t.branch_stock, t.stock_ledger, t.item, STOCKOUTS_AS_OF)


def fifo_cost_of_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost of what each branch sold, at the prices of the deliveries it came from, and how much of it had expired."""
    return cost_of_sales(Tables(spark, folder).stock_ledger)


def stock_ledger_cutover(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Correct beginning dates, move the ledger rows up to them to the history ledger, and recompute all stock from what remains: one
    row per stock row.  Writes the stock master and both ledgers together; runs that share a ``history`` folder continue from each other."""
    t = Tables(spark, folder, history)
    ensure_checkpoint_dir(spark)
    stock = L.apply_new_dates(t.branch_stock, L.fix_beginning_dates(t.branch_stock, t.stock_ledger, REPAIR_AFTER))
    stock = L.apply_new_dates(stock, L.fill_beginning_dates(stock, t.stock_ledger)).checkpoint()
    moved = t.written("stock_ledger_history")
    archived, live = L.archive_ledger(stock, t.stock_ledger, read_layers(spark, moved) if moved else None)
    archived = archived.checkpoint()
    rows = L.recalculated_on_hand(stock, live).withColumnRenamed("rows", "live").join(
        archived.groupBy(*L.KEY).agg(F.count(F.lit(1)).alias("archived")), L.KEY, "left").join(stock.select(*L.KEY, "begin_date"), L.KEY)

    def tables(balances: DataFrame) -> dict[str, DataFrame | Changes]:
        unstocked = live.join(stock.select(*L.KEY), L.KEY, "left_anti").select(*t.stock_ledger.columns)
        return {"branch_stock": with_changes(stock, balances, L.KEY, {"on_hand": "new_on_hand"}),
                "stock_ledger": L.rebalanced_ledger(stock, live).select(*t.stock_ledger.columns).unionByName(unstocked),
                "stock_ledger_history": Changes(archived, moved)}

    return publish(rows.select(*L.KEY, "begin_date", F.coalesce("archived", F.lit(0)).alias("archived"), "live", "old_on_hand", "new_on_hand"),
                   "stock_ledger_cutover", tables, history)


def ledger_to_stock_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stock master merged with the latest ledger position of every key."""
    t = Tables(spark, folder)
    return publish(L.ledger_to_stock(t.branch_stock, t.stock_ledger), "ledger_to_stock_upsert",
                   lambda rows: {"branch_stock": rows})


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

RECALCULATED_ON_HAND_SQL = """
SELECT bs.branch_code, bs.item_id, bs.on_hand AS old_on_hand,
       bs.begin_qty + coalesce((
         SELECT sum(coalesce(sl.qty_in, 0) - coalesce(sl.qty_out, 0)) FROM stock_ledger sl
         WHERE sl.branch_code = bs.branch_code AND sl.item_id = bs.item_id
           AND (bs.begin_date IS NULL OR sl.txn_date > bs.begin_date)), 0) AS new_on_hand,
       (SELECT count(*) FROM stock_ledger sl
         WHERE sl.branch_code = bs.branch_code AND sl.item_id = bs.item_id
           AND (bs.begin_date IS NULL OR sl.txn_date > bs.begin_date)) AS rows
FROM branch_stock bs
"""

EXPIRING_STOCK_SQL = """
WITH layers AS (
  SELECT sl.*, bs.on_hand - coalesce(sum(sl.qty_in) OVER (
           PARTITION BY sl.branch_code, sl.item_id ORDER BY sl.txn_date DESC, sl.ledger_no DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS room
  FROM stock_ledger sl JOIN branch_stock bs ON bs.branch_code = sl.branch_code AND bs.item_id = sl.item_id
  WHERE sl.qty_in > 0
)
SELECT branch_code, item_id, ledger_no, expires_on, least(qty_in, room) AS quantity, expires_on < DATE '2024-12-31' AS expired,
       round(least(qty_in, room) * purchase_price, 2) AS value
FROM layers WHERE room > 0 AND expires_on <= DATE '2025-01-30'
"""

COST_OF_SALES_SQL = """
WITH brought AS (
  SELECT *, sum(qty_in) OVER (PARTITION BY branch_code, item_id ORDER BY txn_date, ledger_no ROWS UNBOUNDED PRECEDING) AS until
  FROM stock_ledger WHERE qty_in > 0
),
taken AS (
  SELECT *, sum(qty_out) OVER (PARTITION BY branch_code, item_id ORDER BY txn_date, ledger_no ROWS UNBOUNDED PRECEDING) AS until
  FROM stock_ledger WHERE qty_out > 0
),
parts AS (
  SELECT t.branch_code, t.item_id, t.ledger_no, b.purchase_price AS price, b.expires_on < t.txn_date AS expired,
         least(t.until, b.until) - greatest(t.until - t.qty_out, b.until - b.qty_in) AS quantity
  FROM taken t JOIN brought b ON b.branch_code = t.branch_code AND b.item_id = t.item_id
    AND b.until > t.until - t.qty_out AND t.until > b.until - b.qty_in
),
sale_parts AS (
  SELECT branch_code, item_id, ledger_no, coalesce(sum(quantity) FILTER (price IS NOT NULL), 0) AS costed, sum(quantity * price) AS cost,
         coalesce(sum(quantity) FILTER (expired), 0) AS expired
  FROM parts GROUP BY ALL
)
SELECT t.branch_code, t.item_id, date_trunc('month', t.txn_date)::DATE AS month, sum(t.qty_out) AS sold, sum(t.qty_out - coalesce(p.costed, 0)) AS uncosted,
       round(coalesce(sum(p.cost), 0), 2) AS cost, coalesce(sum(p.expired), 0) AS expired
FROM taken t LEFT JOIN sale_parts p ON p.branch_code = t.branch_code AND p.item_id = t.item_id AND p.ledger_no = t.ledger_no
WHERE lower(trim(t.source_code)) = 'sold' GROUP BY ALL
"""

LEDGER_CUTOVER_SQL = """
WITH first AS (
  SELECT branch_code, item_id, arg_min(txn_date, (txn_date, ledger_no)) AS day, arg_min(lower(source_code), (txn_date, ledger_no)) = 'pcrc' AS receipt
  FROM stock_ledger GROUP BY 1, 2
),
stock AS (
  SELECT bs.branch_code, bs.item_id, bs.begin_qty, bs.on_hand,
         CASE WHEN receipt AND (begin_date IS NULL AND bs.item_id <> '' OR begin_date > DATE '2023-06-30' AND day <= begin_date)
              THEN day - 1 ELSE begin_date END AS begin_date
  FROM branch_stock bs LEFT JOIN first ON first.branch_code = bs.branch_code AND first.item_id = bs.item_id
)
SELECT s.branch_code, s.item_id, s.begin_date, count(l.item_id) FILTER (l.txn_date <= s.begin_date) AS archived,
       count(l.item_id) FILTER (s.begin_date IS NULL OR l.txn_date > s.begin_date) AS live, s.on_hand AS old_on_hand,
       s.begin_qty + coalesce(sum(coalesce(l.qty_in, 0) - coalesce(l.qty_out, 0)) FILTER (s.begin_date IS NULL OR l.txn_date > s.begin_date), 0) AS new_on_hand
FROM stock s LEFT JOIN stock_ledger l ON l.branch_code = s.branch_code AND l.item_id = s.item_id
GROUP BY s.branch_code, s.item_id, s.begin_date, s.begin_qty, s.on_hand
"""

RUNNING_BALANCES_SQL = """
SELECT sl.branch_code, sl.item_id, sl.ledger_no, sl.txn_date, sl.source_no, sl.qty_in, sl.qty_out,
       sl.on_hand AS old_on_hand,
       (coalesce(bs.begin_qty, 0) + sum(coalesce(sl.qty_in, 0) - coalesce(sl.qty_out, 0)) OVER (
          PARTITION BY sl.branch_code, sl.item_id
          ORDER BY sl.txn_date NULLS FIRST, sl.ledger_no NULLS FIRST, sl.source_no NULLS FIRST,
                   sl.qty_in NULLS FIRST, sl.qty_out NULLS FIRST, sl.on_hand NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(18,4) AS on_hand
FROM stock_ledger sl JOIN branch_stock bs ON bs.branch_code = sl.branch_code AND bs.item_id = sl.item_id
WHERE bs.begin_date IS NULL OR sl.txn_date > bs.begin_date
"""

# Lists every single day of every key with its balance and groups consecutive days.
STOCKOUT_LOSSES_SQL = """
WITH l AS (SELECT * FROM stock_ledger WHERE txn_date IS NULL OR txn_date <= DATE '2024-12-31'),
counted AS (
  SELECT l.branch_code, l.item_id, l.txn_date, coalesce(bs.begin_qty, 0) AS begin_qty, coalesce(l.qty_in, 0) - coalesce(l.qty_out, 0) AS net
  FROM l JOIN branch_stock bs ON bs.branch_code = l.branch_code AND bs.item_id = l.item_id
  WHERE bs.begin_date IS NULL OR l.txn_date > bs.begin_date
),
span AS (
  SELECT branch_code, item_id, any_value(begin_qty) + coalesce(sum(net) FILTER (txn_date IS NULL), 0) AS opening, min(txn_date) AS first_day
  FROM counted GROUP BY 1, 2
),
calendar AS (
  SELECT branch_code, item_id, opening, unnest(generate_series(first_day, DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM span WHERE first_day IS NOT NULL
),
moved AS (SELECT branch_code, item_id, txn_date AS day, sum(net) AS net FROM counted GROUP BY 1, 2, 3),
balance AS (
  SELECT c.branch_code, c.item_id, c.day, c.opening + sum(coalesce(m.net, 0)) OVER (PARTITION BY c.branch_code, c.item_id ORDER BY c.day) AS held
  FROM calendar c LEFT JOIN moved m ON m.branch_code = c.branch_code AND m.item_id = c.item_id AND m.day = c.day
),
empty AS (
  SELECT branch_code, item_id, day, day - row_number() OVER (PARTITION BY branch_code, item_id ORDER BY day)::INTEGER AS run
  FROM balance WHERE held <= 0
),
runs AS (SELECT branch_code, item_id, min(day) AS started_on, max(day) AS ended_on, count(*) AS days FROM empty GROUP BY branch_code, item_id, run),
lost AS (
  SELECT r.branch_code, r.item_id, r.started_on, r.ended_on, r.days, r.days * coalesce(sum(l.qty_out), 0)::DOUBLE / 28 AS lost_quantity
  FROM runs r LEFT JOIN l ON l.branch_code = r.branch_code AND l.item_id = r.item_id AND upper(trim(l.source_code)) = 'SOLD'
    AND l.txn_date BETWEEN r.started_on - 28 AND r.started_on - 1
  GROUP BY r.branch_code, r.item_id, r.started_on, r.ended_on, r.days
)
SELECT lost.*, ended_on = DATE '2024-12-31' AS open, lost_quantity * i.selling_price::DOUBLE AS lost_value
FROM lost LEFT JOIN item i ON i.item_id = lost.item_id
"""

MONTH_END_VALUATION_SQL = """
WITH counted AS (
  SELECT sl.branch_code, sl.item_id, date_trunc('month', sl.txn_date)::DATE AS month,
         coalesce(sl.qty_in, 0) - coalesce(sl.qty_out, 0) AS net
  FROM stock_ledger sl JOIN branch_stock bs ON bs.branch_code = sl.branch_code AND bs.item_id = sl.item_id
  WHERE (bs.begin_date IS NULL OR sl.txn_date > bs.begin_date) AND sl.txn_date IS NOT NULL
),
last AS (SELECT date_trunc('month', max(txn_date))::DATE AS m FROM stock_ledger),
starts AS (
  SELECT bs.branch_code, bs.item_id, coalesce(bs.begin_qty, 0) AS begin_qty,
         coalesce(date_trunc('month', bs.begin_date)::DATE,
                  (SELECT min(c.month) FROM counted c WHERE c.branch_code = bs.branch_code AND c.item_id = bs.item_id))
           AS start
  FROM branch_stock bs
),
cal AS (
  SELECT s.branch_code, s.item_id, s.begin_qty, unnest(generate_series(s.start, last.m, INTERVAL 1 MONTH))::DATE AS month
  FROM starts s, last WHERE s.start <= last.m
),
pos AS (
  SELECT cal.branch_code, cal.item_id, last_day(cal.month) AS month_end,
         (cal.begin_qty + coalesce((SELECT sum(c.net) FROM counted c WHERE c.branch_code = cal.branch_code
                                      AND c.item_id = cal.item_id AND c.month <= cal.month), 0))::DECIMAL(18,4) AS on_hand
  FROM cal
)
SELECT pos.*, i.unit_price, round(pos.on_hand * i.unit_price, 2)::DECIMAL(18,2) AS value
FROM pos LEFT JOIN item i ON i.item_id = pos.item_id
"""

REALIGNED_ON_HAND_SQL = """
SELECT * FROM (""" + RECALCULATED_ON_HAND_SQL + """) r
WHERE EXISTS (SELECT 1 FROM stock_ledger sl WHERE sl.branch_code = r.branch_code AND sl.item_id = r.item_id
              AND sl.ledger_no = 1 AND sl.txn_date = DATE '2023-01-01')
"""

ARCHIVED_LEDGER_SQL = """
SELECT sl.branch_code, sl.item_id, sl.ledger_no,
       row_number() OVER (PARTITION BY sl.branch_code, sl.item_id ORDER BY sl.txn_date, sl.ledger_no) AS history_no,
       sl.txn_date, sl.qty_in, sl.qty_out
FROM stock_ledger sl JOIN branch_stock bs ON bs.branch_code = sl.branch_code AND bs.item_id = sl.item_id
WHERE bs.begin_date IS NOT NULL AND sl.txn_date <= bs.begin_date
"""

_FIRST_ROW_SQL = """
WITH f AS (
  SELECT branch_code, item_id, txn_date AS first_date, source_code AS first_code,
         row_number() OVER (PARTITION BY branch_code, item_id ORDER BY txn_date, ledger_no) AS r
  FROM stock_ledger
)
"""

REPAIRED_BEGIN_DATES_SQL = _FIRST_ROW_SQL + """
SELECT bs.branch_code, bs.item_id, bs.begin_date AS old_begin_date, f.first_date - 1 AS new_date
FROM branch_stock bs JOIN f ON f.branch_code = bs.branch_code AND f.item_id = bs.item_id AND f.r = 1
WHERE bs.begin_date > DATE '2023-06-30' AND lower(f.first_code) = 'pcrc' AND f.first_date <= bs.begin_date
"""

FILLED_BEGIN_DATES_SQL = _FIRST_ROW_SQL + """
SELECT bs.branch_code, bs.item_id, bs.acquired_on AS old_acquired_on, f.first_date - 1 AS new_date
FROM branch_stock bs JOIN f ON f.branch_code = bs.branch_code AND f.item_id = bs.item_id AND f.r = 1
WHERE bs.begin_date IS NULL AND bs.item_id <> '' AND lower(f.first_code) = 'pcrc'
"""

PROVISIONED_STOCK_SQL = """
WITH stores AS (SELECT branch_code FROM branch WHERE branch_code LIKE 'B%' AND active),
canon AS (SELECT item_id, has_bom FROM item WHERE item_id LIKE 'POS%'),
new_items AS (
  SELECT s.branch_code, c.item_id, c.has_bom FROM stores s, canon c
  WHERE NOT EXISTS (SELECT 1 FROM branch_stock bs WHERE bs.branch_code = s.branch_code AND bs.item_id = c.item_id)
),
comps AS (
  SELECT DISTINCT n.branch_code, ic.component_id AS item_id
  FROM new_items n JOIN item_component ic ON ic.item_id = n.item_id
  WHERE n.has_bom AND ic.component_id IN (SELECT item_id FROM item)
    AND NOT EXISTS (SELECT 1 FROM branch_stock bs WHERE bs.branch_code = n.branch_code AND bs.item_id = ic.component_id)
    AND NOT EXISTS (SELECT 1 FROM new_items m WHERE m.branch_code = n.branch_code AND m.item_id = ic.component_id)
)
SELECT branch_code, item_id, 'item' AS reason, DATE '2025-01-01' AS acquired_on, DATE '2025-01-01' AS begin_date,
       0::DECIMAL(18,4) AS on_hand FROM new_items
UNION ALL
SELECT branch_code, item_id, 'component', DATE '2025-01-01', DATE '2025-01-01', 0::DECIMAL(18,4) FROM comps
"""

SUB_UNIT_TAGS_SQL = """
SELECT i.item_id, i.description, count(*) AS components
FROM item i JOIN item_component ic ON ic.item_id = i.item_id
WHERE i.has_sub_unit = false AND i.has_bom = false
GROUP BY i.item_id, i.description
"""

LISTED_SUB_UNIT_TAGS_SQL = """
SELECT i.item_id,
       (SELECT count(*) FROM item_component ic WHERE ic.item_id = i.item_id) AS components,
       (SELECT count(DISTINCT branch_code) FROM branch_stock bs WHERE bs.item_id = i.item_id) AS branches
FROM item i
WHERE i.item_type = 'RM' AND coalesce(i.has_sub_unit, false) = false
  AND EXISTS (SELECT 1 FROM item_component ic WHERE ic.item_id = i.item_id)
  AND EXISTS (SELECT 1 FROM branch_stock bs WHERE bs.item_id = i.item_id)
"""

LEDGER_BALANCE_AUDIT_SQL = """
WITH r AS (""" + RECALCULATED_ON_HAND_SQL + """),
k AS (
  SELECT branch_code, item_id, arg_max(on_hand, (txn_date, ledger_no)) AS last_ledger_on_hand,
         count(*) FILTER (WHERE txn_date < prev_max) AS out_of_order
  FROM (SELECT *, max(txn_date) OVER (PARTITION BY branch_code, item_id ORDER BY ledger_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM stock_ledger)
  GROUP BY branch_code, item_id
)
SELECT r.branch_code, r.item_id, r.old_on_hand AS on_hand, r.new_on_hand, k.last_ledger_on_hand,
       r.old_on_hand - r.new_on_hand AS difference, coalesce(k.out_of_order, 0) AS out_of_order, 'mismatch' AS reason
FROM r LEFT JOIN k ON k.branch_code = r.branch_code AND k.item_id = r.item_id
WHERE r.old_on_hand <> r.new_on_hand OR (k.last_ledger_on_hand IS NOT NULL AND k.last_ledger_on_hand <> r.new_on_hand)
   OR coalesce(k.out_of_order, 0) > 0
UNION ALL
SELECT k.branch_code, k.item_id, NULL, NULL, k.last_ledger_on_hand, NULL, k.out_of_order, 'no_stock_row'
FROM k WHERE NOT EXISTS (SELECT 1 FROM branch_stock bs WHERE bs.branch_code = k.branch_code AND bs.item_id = k.item_id)
"""

LEDGER_TO_STOCK_SQL = """
WITH last AS (
  SELECT branch_code, item_id, arg_max(on_hand, (txn_date, ledger_no)) AS on_hand,
         arg_max(ledger_no, (txn_date, ledger_no)) AS ledger_no, min(txn_date) AS first_date
  FROM stock_ledger GROUP BY branch_code, item_id
)
SELECT bs.branch_code, bs.item_id, bs.acquired_on, bs.begin_date, coalesce(l.ledger_no, bs.ledger_no) AS ledger_no,
       bs.begin_qty, CASE WHEN l.item_id IS NOT NULL THEN l.on_hand ELSE bs.on_hand END AS on_hand,
       bs.reserved, bs.back_order, bs.floating
FROM branch_stock bs LEFT JOIN last l ON l.branch_code = bs.branch_code AND l.item_id = bs.item_id
UNION ALL
SELECT l.branch_code, l.item_id, l.first_date, l.first_date, l.ledger_no, 0, l.on_hand, 0, 0, 0
FROM last l WHERE NOT EXISTS (SELECT 1 FROM branch_stock bs WHERE bs.branch_code = l.branch_code AND bs.item_id = l.item_id)
"""
