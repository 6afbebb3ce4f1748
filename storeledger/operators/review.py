"""Catalog review round trip: the exported temporary items come back as a reviewed key-mapping sheet, which is
cleaned, matched to the temporary items by description, and merged into the catalog.

The stores applied such sheets one row at a time, so later rows saw earlier results.  The set-based form used
here gives the same outcome: the k-th mapping row of a description pairs with that description's k-th
candidate; a new id "exists" when it is in the catalog or on an earlier valid row; and when several rows write
the same attribute, the last row wins.  This holds because no new id may itself be a temporary id, which the
cleaning step rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast, is_blank
from storeledger.operators.catalog import MARK_POSITION, TEMP_MARK, rekey, temp_items
from storeledger.session import ensure_checkpoint_dir

M18 = DecimalType(18, 2)
# Sheet positions of the reviewed key-mapping workbook (0-based), as the review export lays them out.
MAPPING_COLUMNS = ["old_barcode", "old_description", "new_id", "new_barcode", "new_description", "category",
                   "modified", "price"]
SHORT_NAME_LENGTH = 14
DELETION_MARK = "deletion"  # reviewers type this into the old barcode of rows to drop
INSERTED_ITEM_TYPE = "FG"  # item type given to items created from the sheet
MODIFIED_BY = "catalog merge"
# What an existing item takes over from the temporary item that is merged into it.
TAKEN_OR_EMPTY = ["size_id", "measure_id", "image_path"]
TAKEN = ["short_name", "item_type", "discount_1", "discount_2", "discount_3", "dealer_discount", "is_combo", "has_promo", "active"]


def clean_key_mapping(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mapping, rejects) from workbook rows ``(path, row_no, cells)``.

    The first row of each file is its header.  A row is rejected, with the first reason that applies, when the
    old barcode contains 'deletion' or is not 12 characters, when the new id, barcode or description is empty,
    or when the new id is a temporary id.  Short name = first 14 characters of the new description; a
    3-character category gets a leading '0'; a price that is not a number reads as 0.
    """
    first = rows.groupBy("path").agg(F.min("row_no").alias("_header"))
    body = rows.join(first, "path").filter(F.col("row_no") > F.col("_header"))
    cols = [F.trim(F.get("cells", i)).alias(name) for i, name in enumerate(MAPPING_COLUMNS)]
    m = body.select("path", "row_no", *cols)
    reason = (F.when(F.coalesce(F.col("old_barcode").contains(DELETION_MARK), F.lit(False)), F.lit("deletion"))
              .when(F.coalesce(F.length("old_barcode"), F.lit(0)) != 12, F.lit("bad_old_barcode"))
              .when(is_blank("new_id"), F.lit("no_new_id"))
              .when(is_blank("new_barcode"), F.lit("no_new_barcode"))
              .when(is_blank("new_description"), F.lit("no_new_description"))
              .when(F.substring("new_id", MARK_POSITION, 1) == TEMP_MARK, F.lit("temporary_new_id")))
    m = m.withColumn("reason", reason)
    rejects = m.filter(F.col("reason").isNotNull())
    price = F.coalesce(F.expr("try_cast(price AS DECIMAL(18,2))"), F.lit(0).cast(M18))
    category = F.when(F.length("category") == 3, F.concat(F.lit("0"), F.col("category"))).otherwise(
        F.col("category"))
    mapping = m.filter(F.col("reason").isNull()).select(
        "path", "row_no", "old_barcode", "old_description", "new_id", "new_barcode", "new_description",
        F.substring("new_description", 1, SHORT_NAME_LENGTH).alias("short_name"), category.alias("category"),
        price.alias("price"))
    return mapping, rejects


def description_key(c) -> F.Column:
    """Descriptions compare ignoring case and trailing blanks."""
    return F.lower(F.rtrim(c))


def match_temp_items(mapping: DataFrame, item: DataFrame, counts: DataFrame, prefer: str = "fewest") -> DataFrame:
    """Pair each mapping row with one active temporary item by old description and choose its action.

    Candidates of a description are ranked by sale lines (fewest first, or most with ``prefer="most"``), then
    id; the k-th mapping row of the description (in file, row order) takes the k-th candidate.  Action:
    'insert' (no candidate, new id unknown), 'noop' (no candidate, new id exists), 'rename' (candidate, new id
    unknown), 'merge' (candidate, new id exists).  A new id exists when it is in the catalog or on an earlier
    valid row.
    """
    lines_order = F.col("sale_lines").asc() if prefer == "fewest" else F.col("sale_lines").desc()
    cands = (temp_items(item).select("item_id", description_key(F.col("description")).alias("_d"))
             .join(counts.select("item_id", "sale_lines"), "item_id", "left")
             .withColumn("sale_lines", F.coalesce("sale_lines", F.lit(0)))
             .withColumn("_k", F.row_number().over(Window.partitionBy("_d").orderBy(lines_order, "item_id")))
             .select(F.col("item_id").alias("temp_id"), "_d", "_k"))
    m = (mapping.withColumn("_d", description_key(F.col("old_description")))
         .withColumn("_k", F.row_number().over(Window.partitionBy("_d").orderBy("path", "row_no")))
         .withColumn("_first", F.row_number().over(Window.partitionBy("new_id").orderBy("path", "row_no"))))
    known = bounded_broadcast(item.select(F.col("item_id").alias("_known")))
    out = (m.join(cands, ["_d", "_k"], "left")
           .join(known, F.col("new_id") == F.col("_known"), "left"))
    exists = F.col("_known").isNotNull() | (F.col("_first") > 1)
    matched = F.col("temp_id").isNotNull()
    action = (F.when(matched & exists, F.lit("merge")).when(matched, F.lit("rename"))
              .when(exists, F.lit("noop")).otherwise(F.lit("insert")))
    return out.select("path", "row_no", "old_description", "temp_id", "new_id", "new_barcode", "new_description",
                      "short_name", "category", "price", action.alias("action"))


def merge_catalog(matches: DataFrame, item: DataFrame, dependents: dict[str, DataFrame], now: str,
                  stock_tables: tuple[str, ...] = ("branch_stock",)) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Carry out the matched actions; returns the next catalog and dependent tables.

    * insert: a new active item with the sheet's id, barcode, description, short name, category and both
      prices; discounts 0; combo and promo off; size, unit and image null.
    * rename: the temporary item takes the new id, barcode, description, category and prices, keeps its short
      name, and every dependent table is repointed to the new id.
    * merge: the existing item takes barcode, description, category and prices from the sheet, and short name,
      size, unit, image, type, discounts, combo and promo flags and the active flag from the temporary item (null
      size, unit and image become empty); dependents other than the stock tables are repointed; the temporary
      item is deactivated.
    Every item that a row writes is stamped with ``now``.
    When several rows write one item, the last row (file, row order) wins.  Renames apply first, then
    inserts, then merges, so a later row can merge into an item an earlier row created.
    """
    ensure_checkpoint_dir(matches.sparkSession)
    matches = matches.checkpoint()  # each action reads them again
    pos = F.struct("path", "row_no")
    sheet = F.struct("new_barcode", "new_description", "category", "price", "short_name", "temp_id")

    renames = matches.filter(F.col("action") == "rename")
    merges = matches.filter(F.col("action") == "merge")
    inserts = matches.filter(F.col("action") == "insert")

    stamp = {"modified_by": F.lit(MODIFIED_BY), "modified_at": F.lit(now).cast("timestamp_ntz"),
             "priced_at": F.lit(now).cast("timestamp_ntz")}

    def replaced(rows: DataFrame, hit: F.Column, new: dict[str, F.Column]) -> DataFrame:
        return rows.select(*[F.when(hit, new[c]).otherwise(F.col(c)).cast(item.schema[c].dataType).alias(c) if c in new
                             else F.col(c) for c in item.columns])

    # rename: keyed by the temporary item; the last row naming it wins
    ren = renames.groupBy("temp_id").agg(F.max_by(F.struct("new_id", sheet.alias("s")), pos).alias("_r"))
    ren = ren.select(F.col("temp_id").alias("_tid"), "_r")
    cat = replaced(item.join(ren, item["item_id"] == F.col("_tid"), "left"), F.col("_tid").isNotNull(), stamp | {
        "item_id": F.col("_r.new_id"), "barcode": F.col("_r.s.new_barcode"), "description": F.col("_r.s.new_description"),
        "category": F.col("_r.s.category"), "unit_price": F.col("_r.s.price"), "selling_price": F.col("_r.s.price")})

    # insert: one new item per new id (the last row wins)
    ins = inserts.groupBy("new_id").agg(F.max_by(sheet, pos).alias("s"))
    zero = F.lit(0).cast(M18)
    new_rows = ins.select(
        *[(stamp | {"item_id": F.col("new_id"), "barcode": F.col("s.new_barcode"), "description": F.col("s.new_description"),
           "short_name": F.col("s.short_name"), "category": F.col("s.category"),
           "item_type": F.lit(INSERTED_ITEM_TYPE), "unit_price": F.col("s.price"),
           "selling_price": F.col("s.price"), "discount_1": zero, "discount_2": zero, "discount_3": zero,
           "dealer_discount": zero, "is_combo": F.lit(False), "has_promo": F.lit(False),
           "active": F.lit(True)}).get(c, F.lit(None)).cast(item.schema[c].dataType).alias(c) for c in item.columns])
    cat = cat.unionByName(new_rows)

    # merge: keyed by the existing target; the last row writing it wins
    mer = merges.groupBy("new_id").agg(F.max_by(sheet, pos).alias("_m"))
    temp_attrs = item.select(F.col("item_id").alias("_src"), F.struct(*[
        F.coalesce(c, F.lit("")).alias(c) for c in TAKEN_OR_EMPTY], *TAKEN).alias("_t"))
    mer = mer.join(temp_attrs, F.col("_m.temp_id") == F.col("_src"), "left").withColumnRenamed("new_id", "_target")
    cat = replaced(cat.join(mer, cat["item_id"] == F.col("_target"), "left"), F.col("_target").isNotNull(), stamp | {
        "barcode": F.col("_m.new_barcode"), "description": F.col("_m.new_description"), "category": F.col("_m.category"),
        "unit_price": F.col("_m.price"), "selling_price": F.col("_m.price"),
        **{c: F.col(f"_t.{c}") for c in TAKEN_OR_EMPTY + TAKEN}})
    merged_temps = merges.select(F.col("temp_id").alias("_dead")).distinct()
    cat = (cat.join(merged_temps, cat["item_id"] == F.col("_dead"), "left")
           .withColumn("active", F.when(F.col("_dead").isNotNull(), F.lit(False)).otherwise(F.col("active")))
           .drop("_dead"))

    rename_map = renames.select(F.col("temp_id").alias("old_id"), "new_id").dropDuplicates(["old_id"])
    merge_map = merges.select(F.col("temp_id").alias("old_id"), "new_id").dropDuplicates(["old_id"])
    out = {}
    for name, df in dependents.items():
        mapping = rename_map if name in stock_tables else rename_map.unionByName(merge_map)
        out[name] = rekey(df, mapping)
    return cat, out
