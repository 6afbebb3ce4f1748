"""Catalog consolidation: usage counts, quarantine of legacy ids, re-keying of dependent tables, and the
review report of temporary items.

The catalog is bounded (tens of thousands of items), so key maps derived from it are size-checked broadcasts;
dependent tables (sale lines, stock rows) are large and are only ever scanned, filtered and aggregated --
usage counts are one ``groupBy`` over a tagged union, never a product of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import bounded_broadcast, char_at, set_char
from storeledger.functions.windows import global_row_number

CANONICAL_PREFIX = "POS"
TEMP_MARK = "X"  # 7th character of a temporary id
MARK_POSITION = 7
ID_LENGTH = 12


def reference_counts(item: DataFrame, dependents: dict[str, DataFrame], only: DataFrame | None = None) -> DataFrame:
    """Per catalog item, the number of rows referring to it in each dependent table (one column per entry of
    ``dependents``, named by its key).  Counts are true counts taken per table; ids compare exactly.

    ``only`` (rows of the catalog) limits the result to those items.  Each dependent table is then cut to the
    rows naming one of them before anything is shuffled, so rows about other items are never aggregated."""
    targets = item.select("item_id") if only is None else only.select("item_id")
    keep = None if only is None else bounded_broadcast(targets.select(F.col("item_id").alias("_keep")))
    tagged = None
    for name, df in dependents.items():
        part = df.select("item_id", F.lit(name).alias("_table"))
        if keep is not None:
            part = part.join(keep, part["item_id"] == keep["_keep"], "left_semi")
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("item_id").agg(*[F.count_if(F.col("_table") == n).alias(n) for n in dependents])
    out = targets.join(counts, "item_id", "left")
    return out.select("item_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in dependents])


def is_temporary(c: str = "item_id"):
    return char_at(c, MARK_POSITION) == TEMP_MARK


def quarantine_keys(item: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Legacy ids (neither canonical nor temporary) with the id and barcode they move to: the 7th character
    set to 'X' when at least 7 long.  ``status`` is 'collision' when the new id differs from the id and equals
    another item's id or another selected item's new id; otherwise 'ok'.

    ``scope`` names columns that tell separate catalogs apart: ids collide only within one."""
    sel = item.filter(~F.col("item_id").startswith(CANONICAL_PREFIX) & ~is_temporary()).select(
        *scope, "item_id", set_char("item_id", MARK_POSITION, TEMP_MARK).alias("new_id"),
        set_char("barcode", MARK_POSITION, TEMP_MARK).alias("new_barcode"))
    taken = bounded_broadcast(item.select(*scope, F.col("item_id").alias("new_id"), F.lit(True).alias("_taken")))
    shared = sel.groupBy(*scope, "new_id").agg(F.count(F.lit(1)).alias("_n"))
    out = sel.join(taken, [*scope, "new_id"], "left").join(shared, [*scope, "new_id"], "left")
    moved = F.col("new_id") != F.col("item_id")
    collide = moved & (F.col("_taken").isNotNull() | (F.col("_n") > 1))
    return out.select(*scope, "item_id", "new_id", "new_barcode",
                      F.when(collide, F.lit("collision")).otherwise(F.lit("ok")).alias("status"))


def key_map(quarantined: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Old id -> new id for the accepted moves, per ``scope``."""
    return quarantined.filter((F.col("status") == "ok") & (F.col("new_id") != F.col("item_id"))).select(
        *scope, F.col("item_id").alias("old_id"), "new_id")


def apply_quarantine(item: DataFrame, quarantined: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Catalog with accepted moves applied: new id and barcode, and the item reactivated; per ``scope``."""
    ok = quarantined.filter(F.col("status") == "ok").select(
        *scope, "item_id", F.struct("new_id", "new_barcode").alias("_move"))
    hit = F.col("_move").isNotNull()
    new = {"item_id": F.when(hit, F.col("_move.new_id")).otherwise(F.col("item_id")),
           "barcode": F.when(hit, F.col("_move.new_barcode")).otherwise(F.col("barcode")), "active": hit | F.col("active")}
    return item.join(bounded_broadcast(ok), [*scope, "item_id"], "left").select(*[new[c].alias(c) if c in new else c for c in item.columns])


def rekey(df: DataFrame, mapping: DataFrame, col: str = "item_id", scope: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``col`` replaced by the mapped new id where it names an old one of the same ``scope``; other rows unchanged.
    The map is bounded by the catalog and broadcast after a size check; the dependent table is only scanned."""
    m = bounded_broadcast(mapping.select(*scope, F.col("old_id").alias(col), F.col("new_id").alias("_new")))
    return df.join(m, [*scope, col], "left").withColumn(col, F.coalesce(F.col("_new"), F.col(col))).select(*df.columns)


def rekey_counts(dependents: dict[str, DataFrame], mapping: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rows each dependent table would change, per (table, ``scope``, old id)."""
    key = [*scope, "item_id"]
    m = bounded_broadcast(mapping.withColumnRenamed("old_id", "item_id").select(*key, "new_id"))
    parts = None
    for name, df in dependents.items():
        part = (df.select(*key).join(m, key, "inner").groupBy(*key, "new_id")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), *key, "new_id", "rows"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def temp_items(item: DataFrame) -> DataFrame:
    """Active temporary items: 12-character ids with 'X' in position 7."""
    return item.filter((F.col("active") == F.lit(True)) & (F.length("item_id") == ID_LENGTH) & is_temporary())


def temp_item_report(item: DataFrame, counts: DataFrame) -> DataFrame:
    """Active temporary items for review: barcode with position 7 reset to '0', description, category, modified
    time, price and usage counts, numbered by (description, sale lines, id).  The numbering is a global row
    number over range partitions, so no single task orders the whole report, however many items share a
    description."""
    sel = temp_items(item).select(
        "item_id", set_char("barcode", MARK_POSITION, "0").alias("barcode"), "description", "category",
        "modified_at", "selling_price").join(counts, "item_id", "left")
    sel = sel.withColumn("sale_lines", F.coalesce("sale_lines", F.lit(0)).cast("bigint")).withColumn(
        "stock_rows", F.coalesce("stock_rows", F.lit(0)).cast("bigint"))
    numbered = global_row_number(sel, ["description", "sale_lines", "item_id"], out_col="row_no")
    return numbered.select("row_no", "item_id", "barcode", "description", "category",
                           "modified_at", "selling_price", "sale_lines", "stock_rows")


def deactivate(item: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog with the listed items marked inactive."""
    t = ids.select(F.col("item_id").alias("_t")).dropDuplicates()
    out = item.join(bounded_broadcast(t), item["item_id"] == F.col("_t"), "left")
    return (out.withColumn("active", F.when(F.col("_t").isNotNull(), F.lit(False)).otherwise(F.col("active")))
            .select(*item.columns))


REPORT_COLUMNS = ["row_no", "item_id", "barcode", "description", "category", "modified_at", "selling_price",
                  "sale_lines", "stock_rows"]


def export_temp_items(report: DataFrame, item: DataFrame, folder: str, name: str = "temp_items",
                      rows_per_workbook: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """(manifest, next catalog).  Writes the review report as workbooks of at most ``rows_per_workbook`` rows
    (``<name>.xlsx``, then ``<name>-2.xlsx`` ...; an existing name gets a ``-n`` suffix), a header row then the
    rows in ``row_no`` order; the exported items are marked inactive in the returned catalog."""
    from storeledger.sources.workbooks import write_workbooks
    part = F.floor((F.col("row_no") - 1) / rows_per_workbook)
    book = F.when(part == 0, F.lit(name)).otherwise(F.concat(F.lit(f"{name}-"), (part + 1).cast("string")))
    manifest = write_workbooks(report.withColumn("_book", book), "_book", ["row_no"], REPORT_COLUMNS, folder)
    return manifest, deactivate(item, report.select("item_id"))
