"""Catalog consolidation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import bounded_broadcast, branch_of
from storeledger.operators import catalog as K
from storeledger.operators.imports import import_prices, latest_prices
from storeledger.operators.recipes import recipe_faults
from storeledger.operators.similar_items import suggest_items
from storeledger.plans.publishing import publish, with_changes
from storeledger.session import new_run_folder
from storeledger.sources.tables import Tables


def _dependents(t: Tables) -> dict[str, DataFrame]:
    """The tables that refer to catalog items, keyed by the count column they feed."""
    return {"sale_lines": t.clean("sale_line", "item_id").select("item_id"), "stock_rows": t.branch_stock.select("item_id")}


def reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows referring to each catalog item in the sale lines and the stock master."""
    t = Tables(spark, folder)
    return K.reference_counts(t.item, _dependents(t))


def _quarantined(item: DataFrame, moves: DataFrame) -> dict[str, DataFrame]:
    """The catalog after the accepted moves, and the items that keep their id because the new one is taken."""
    return {"item": K.apply_quarantine(item, moves),
            "rejects": moves.where("status = 'collision'").select("item_id", "new_id", F.lit("new_id_taken").alias("reason"))}


def key_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy ids with the ids they move to, and collisions; writes the catalog with the new ids, and the rejected items."""
    item = Tables(spark, folder).item
    return publish(K.quarantine_keys(item), "key_quarantine", lambda moves: _quarantined(item, moves))


def cascade_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repointed per dependent table and old id; writes the dependent tables with the new ids."""
    t = Tables(spark, folder)
    mapping = K.key_map(K.quarantine_keys(t.item))
    deps = {"sale_line": t.clean("sale_line", "item_id").select("item_id"), "branch_stock": t.branch_stock.select("item_id")}

    def tables(changed: DataFrame) -> dict[str, DataFrame]:
        moved = changed.select(F.col("item_id").alias("old_id"), "new_id").distinct()
        return {name: K.rekey(t.raw(name), moved) for name in deps}

    return publish(K.rekey_counts(deps, mapping), "cascade_rekey", tables)


def temp_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine outcome per legacy item with the dependent rows repointed for it; writes the catalog and both dependent tables
    with the new ids, and the rejected items, as one snapshot."""
    t = Tables(spark, folder)
    q = K.quarantine_keys(t.item)
    mapping = K.key_map(q)
    counts = K.rekey_counts(
        {"sale_lines": t.clean("sale_line", "item_id").select("item_id"), "stock_rows": t.branch_stock.select("item_id")},
        mapping)
    wide = counts.groupBy("item_id").agg(
        *[F.sum(F.when(F.col("table_name") == n, F.col("rows"))).alias(n) for n in ("sale_lines", "stock_rows")])
    out = q.join(wide, "item_id", "left")
    out = out.select("item_id", "new_id", "new_barcode", "status",
                     *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ("sale_lines", "stock_rows")])
    return publish(out, "temp_id_quarantine", lambda moves: _quarantined(t.item, moves) | {
        name: K.rekey(t.raw(name), K.key_map(moves)) for name in ("sale_line", "branch_stock")})


STORE = ["branch_code"]


def store_catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine outcome per store and legacy item, where every store has a catalog of its own: the items it stocks.

    Ids collide only within a store, so an id may move in one and stay in another.  Writes all catalogs, the stock rows and the sale
    lines with the new ids, and the rejected items, as one snapshot.
    """
    t = Tables(spark, folder)
    catalogs = t.branch_stock.select("branch_code", "item_id").join(bounded_broadcast(t.item), "item_id")
    moves = K.quarantine_keys(catalogs, STORE)
    sold = t.clean("sale_line", "item_id").select(branch_of("sale_no").alias("branch_code"), "item_id")
    lines = K.rekey_counts({"sale_lines": sold}, K.key_map(moves, STORE), STORE).select("branch_code", "item_id", "rows")
    out = moves.join(lines, ["branch_code", "item_id"], "left").withColumn("sale_lines", F.coalesce("rows", F.lit(0))).drop("rows")

    def tables(rows: DataFrame) -> dict[str, DataFrame]:
        new_ids = K.key_map(rows, STORE)
        sale_line = t.sale_line.withColumn("branch_code", branch_of("sale_no"))
        return {"item": K.apply_quarantine(catalogs, rows, STORE), "branch_stock": K.rekey(t.branch_stock, new_ids, scope=STORE),
                "sale_line": K.rekey(sale_line, new_ids, scope=STORE).drop("branch_code"),
                "rejects": rows.where("status = 'collision'").select("branch_code", "item_id", "new_id", F.lit("new_id_taken").alias("reason"))}

    return publish(out, "store_catalog_quarantine", tables)


def import_price_lists(rows: DataFrame, item: DataFrame) -> DataFrame:
    """Set every item's cost to its latest price in the workbook ``rows``; writes the catalog and the rejected rows, and returns the
    priced items with their old and new cost."""
    prices, rejects = import_prices(rows, item)
    return publish(latest_prices(prices, item), "price_list_import", lambda priced: {
        "item": with_changes(item, priced, ["item_id"], {"unit_price": "new_price"}), "rejects": rejects})


def temp_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Active temporary items with usage counts, numbered for manual review."""
    t = Tables(spark, folder)
    return K.temp_item_report(t.item, K.reference_counts(t.item, _dependents(t), only=K.temp_items(t.item)))


def temp_item_export(spark: SparkSession, folder: str) -> DataFrame:
    """The review report of active temporary items.  Writes it as workbooks in a new run folder, with their manifest and the
    catalog in which the exported items are inactive."""
    t, run = Tables(spark, folder), new_run_folder(spark, "temp_item_export")
    counts = K.reference_counts(t.item, _dependents(t), only=K.temp_items(t.item))

    def tables(report: DataFrame) -> dict[str, DataFrame]:
        manifest, item = K.export_temp_items(report, t.item, f"{run}/workbooks")
        return {"manifest": manifest, "item": item}

    return publish(K.temp_item_report(t.item, counts), "temp_item_export", tables, run)


def temp_item_deactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Temporary items that the review report exports; writes the catalog in which they are inactive."""
    item = Tables(spark, folder).item
    found = K.temp_items(item).select("item_id", F.lit(False).alias("new_active"))
    return publish(found, "temp_item_deactivation", lambda rows: {"item": K.deactivate(item, rows)})


def recipe_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recipes and pack sizes that are missing, incomplete or contain themselves, to be mended before stock is captured."""
    t = Tables(spark, folder)
    return recipe_faults(t.item, t.item_component)


def temp_item_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical item that each active temporary item probably duplicates, for the review of the catalog."""
    item = Tables(spark, folder).item.select("item_id", "description", "selling_price", "active")
    marked = F.substring("item_id", 7, 1) == "X"
    return suggest_items(item.where(F.col("active") & (F.length("item_id") == 12) & marked), item.where(F.col("item_id").startswith("POS") & ~marked))


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

REFERENCE_COUNTS_SQL = """
SELECT i.item_id,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_line) l WHERE l.item_id = i.item_id) AS sale_lines,
       (SELECT count(*) FROM branch_stock bs WHERE bs.item_id = i.item_id) AS stock_rows
FROM item i
"""

_QUARANTINE_SQL = """
WITH sel AS (
  SELECT item_id,
         CASE WHEN length(item_id) >= 7 THEN substr(item_id, 1, 6) || 'X' || substr(item_id, 8) ELSE item_id END AS new_id,
         CASE WHEN length(barcode) >= 7 THEN substr(barcode, 1, 6) || 'X' || substr(barcode, 8) ELSE barcode END AS new_barcode
  FROM item WHERE item_id NOT LIKE 'POS%' AND coalesce(substr(item_id, 7, 1), '') <> 'X'
),
q AS (
  SELECT s.item_id, s.new_id, s.new_barcode,
         CASE WHEN s.new_id <> s.item_id AND (
                EXISTS (SELECT 1 FROM item i WHERE i.item_id = s.new_id)
                OR EXISTS (SELECT 1 FROM sel o WHERE o.new_id = s.new_id AND o.item_id <> s.item_id))
              THEN 'collision' ELSE 'ok' END AS status
  FROM sel s
)
"""

KEY_QUARANTINE_SQL = _QUARANTINE_SQL + "SELECT * FROM q"

CASCADE_REKEY_SQL = _QUARANTINE_SQL + """
SELECT 'sale_line' AS table_name, l.item_id, q.new_id, count(*) AS rows
FROM (SELECT DISTINCT * FROM sale_line) l JOIN q ON q.item_id = l.item_id AND q.status = 'ok' AND q.new_id <> q.item_id
GROUP BY l.item_id, q.new_id
UNION ALL
SELECT 'branch_stock', bs.item_id, q.new_id, count(*)
FROM branch_stock bs JOIN q ON q.item_id = bs.item_id AND q.status = 'ok' AND q.new_id <> q.item_id
GROUP BY bs.item_id, q.new_id
"""

TEMP_ID_QUARANTINE_SQL = _QUARANTINE_SQL + """
SELECT q.item_id, q.new_id, q.new_barcode, q.status,
       CASE WHEN q.status = 'ok' AND q.new_id <> q.item_id
            THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_line) l WHERE l.item_id = q.item_id) ELSE 0 END AS sale_lines,
       CASE WHEN q.status = 'ok' AND q.new_id <> q.item_id
            THEN (SELECT count(*) FROM branch_stock bs WHERE bs.item_id = q.item_id) ELSE 0 END AS stock_rows
FROM q
"""

STORE_QUARANTINE_SQL = """
WITH cat AS (SELECT bs.branch_code, i.* FROM branch_stock bs JOIN item i ON i.item_id = bs.item_id),
sel AS (
  SELECT branch_code, item_id,
         CASE WHEN length(item_id) >= 7 THEN substr(item_id, 1, 6) || 'X' || substr(item_id, 8) ELSE item_id END AS new_id,
         CASE WHEN length(barcode) >= 7 THEN substr(barcode, 1, 6) || 'X' || substr(barcode, 8) ELSE barcode END AS new_barcode
  FROM cat WHERE item_id NOT LIKE 'POS%' AND coalesce(substr(item_id, 7, 1), '') <> 'X'
),
q AS (
  SELECT s.*, s.new_id <> s.item_id AND (
           EXISTS (SELECT 1 FROM cat c WHERE c.branch_code = s.branch_code AND c.item_id = s.new_id)
           OR EXISTS (SELECT 1 FROM sel o WHERE o.branch_code = s.branch_code AND o.new_id = s.new_id AND o.item_id <> s.item_id)) AS taken
  FROM sel s
),
sold AS (SELECT substr(sale_no, 1, 4) AS branch_code, item_id, count(*) AS n FROM (SELECT DISTINCT * FROM sale_line) GROUP BY 1, 2)
SELECT q.branch_code, q.item_id, q.new_id, q.new_barcode, CASE WHEN q.taken THEN 'collision' ELSE 'ok' END AS status,
       CASE WHEN NOT q.taken AND q.new_id <> q.item_id THEN coalesce(sold.n, 0) ELSE 0 END AS sale_lines
FROM q LEFT JOIN sold ON sold.branch_code = q.branch_code AND sold.item_id = q.item_id
"""

TEMP_ITEM_REPORT_SQL = """
WITH c AS (""" + REFERENCE_COUNTS_SQL + """),
sel AS (
  SELECT i.item_id,
         CASE WHEN length(i.barcode) >= 7 THEN substr(i.barcode, 1, 6) || '0' || substr(i.barcode, 8) ELSE i.barcode END AS barcode,
         i.description, i.category, i.modified_at, i.selling_price, c.sale_lines, c.stock_rows
  FROM item i JOIN c ON c.item_id = i.item_id
  WHERE i.active AND length(i.item_id) = 12 AND substr(i.item_id, 7, 1) = 'X'
)
SELECT row_number() OVER (ORDER BY description, sale_lines, item_id) AS row_no, * FROM sel
"""

TEMP_ITEM_DEACTIVATION_SQL = """
SELECT item_id, false AS new_active FROM item WHERE active AND length(item_id) = 12 AND substr(item_id, 7, 1) = 'X'
"""

RECIPE_FAULTS_SQL = """
WITH RECURSIVE within(item_id, holder) AS (
  SELECT component_id, item_id FROM item_component
  UNION
  SELECT w.item_id, c.item_id FROM within w JOIN item_component c ON c.component_id = w.holder
),
fault AS (
  SELECT item_id, 'missing' AS problem FROM item WHERE has_bom AND item_id NOT IN (SELECT item_id FROM item_component)
  UNION SELECT item_id, 'unknown_component' FROM item_component WHERE component_id NOT IN (SELECT item_id FROM item)
  UNION SELECT item_id, 'no_quantity' FROM item_component WHERE quantity IS NULL OR quantity <= 0
  UNION SELECT item_id, 'loop' FROM within WHERE item_id = holder
)
SELECT item_id, problem, (SELECT count(*) FROM within w WHERE w.item_id = fault.item_id AND w.holder <> w.item_id) AS reaches FROM fault
"""

TEMP_ITEM_SUGGESTIONS_SQL = r"""
WITH w AS (
  SELECT item_id, selling_price, active, list_distinct([x FOR x IN regexp_split_to_array(lower(description), '\s+') IF x <> '']) AS words FROM item
),
pairs AS (
  SELECT a.item_id, b.item_id AS suggested_id, abs(a.selling_price - b.selling_price) AS away,
         len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity
  FROM w a JOIN w b ON b.item_id LIKE 'POS%' AND substr(b.item_id, 7, 1) <> 'X' AND len(a.words) > 0 AND len(b.words) > 0
  WHERE a.active AND length(a.item_id) = 12 AND substr(a.item_id, 7, 1) = 'X'
),
best AS (
  SELECT * FROM pairs WHERE similarity >= 0.75
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, away, suggested_id) = 1
)
SELECT w.item_id, best.suggested_id, best.similarity FROM w LEFT JOIN best ON best.item_id = w.item_id
WHERE w.active AND length(w.item_id) = 12 AND substr(w.item_id, 7, 1) = 'X'
"""
