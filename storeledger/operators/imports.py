"""Stock adjustments, unit conversions and price lists imported from folders of workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast
from storeledger.operators.ledger import post_movements

Q18 = DecimalType(18, 4)
ADJUSTMENT_SHEET, BARCODE_COLUMN, QUANTITY_COLUMN = 1, 0, 5  # where the adjustment workbooks keep their data
CONVERSION_SHEET = 1
CONVERSION_COLUMNS = ["parent_id", "parent_qty", "factor", "child_id", "child_qty"]


def file_name(path_col: str = "path"):
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def import_adjustments(rows: DataFrame, item: DataFrame, txn_date: str, barcode_col: int = BARCODE_COLUMN,
                       quantity_col: int = QUANTITY_COLUMN) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(headers, lines, rejects) from adjustment workbook rows ``(path, row_no, cells)``.

    One adjustment per file, remarked with the file name.  A positive quantity is a credit, a negative one a
    debit of its absolute value.  Rows with a zero or non-numeric quantity (the header among them) or a barcode
    matching no item are rejected with a reason.  A numeric barcode read as '123.0' loses its decimals.
    """
    raw_code = F.trim(F.get("cells", barcode_col))
    code = F.when(raw_code.rlike(r"^\d+\.0+$"), F.regexp_extract(raw_code, r"^(\d+)\.", 1)).otherwise(raw_code)
    qty = F.expr(f"try_cast(trim(get(cells, {quantity_col})) AS DECIMAL(18,4))")
    r = rows.select("path", "row_no", code.alias("barcode"), qty.alias("qty"))
    codes = bounded_broadcast(item.filter(F.col("barcode").isNotNull()).groupBy("barcode").agg(
        F.min("item_id").alias("item_id")))
    r = r.join(codes, "barcode", "left")
    reason = (F.when(F.col("qty").isNull(), F.lit("not_a_number")).when(F.col("qty") == 0, F.lit("zero"))
              .when(F.col("item_id").isNull(), F.lit("unknown_barcode")))
    r = r.withColumn("reason", reason)
    good = r.filter(F.col("reason").isNull())
    lines = good.select(
        "path", "row_no", "item_id",
        F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0)).cast(Q18).alias("credit_qty"),
        F.when(F.col("qty") < 0, -F.col("qty")).otherwise(F.lit(0)).cast(Q18).alias("debit_qty"))
    headers = good.groupBy("path").agg(F.count(F.lit(1)).alias("lines")).select(
        "path", file_name().alias("remark"), F.lit(txn_date).cast("date").alias("txn_date"), "lines")
    rejects = r.filter(F.col("reason").isNotNull()).select("path", "row_no", "barcode", "reason")
    return headers, lines, rejects


def workbook_stem(path_col: str = "path"):
    """The workbook's file name without its extension and without a '-n' suffix added on a name clash."""
    return F.regexp_extract(file_name(path_col), r"^(.*?)(-\d+)?\.[^.]*$", 1)


def adjustment_movements(lines: DataFrame, txn_date: str, branch: str | None = None) -> DataFrame:
    """Stock movements of imported adjustment lines: a credit leaves stock (``qty_out``), a debit adds to it
    (``qty_in``).  Each line moves stock at ``branch``, or, with none given, at the branch its workbook is
    named after; the workbook's file name is the source document, so importing the same file again posts
    nothing new.  ``row_no`` orders lines of one workbook."""
    where = F.lit(branch) if branch else workbook_stem()
    return lines.select(where.alias("branch_code"), "item_id", F.lit(txn_date).cast("date").alias("txn_date"),
                        file_name().alias("source_no"), "row_no",
                        F.col("debit_qty").cast(Q18).alias("qty_in"), F.col("credit_qty").cast(Q18).alias("qty_out"))


def post_adjustments(lines: DataFrame, stock_ledger: DataFrame, txn_date: str,
                     branch: str | None = None) -> DataFrame:
    """New ledger rows for imported adjustment lines, continuing each key's ledger number and balance in
    (date, file, row) order."""
    return post_movements(adjustment_movements(lines, txn_date, branch), stock_ledger,
                          order=("txn_date", "source_no", "row_no"))


def load_unit_conversions(rows: DataFrame) -> DataFrame:
    """Typed (parent id, parent quantity, factor, child id, child quantity) rows from conversion workbooks; no
    conversion arithmetic is applied.  Rows whose quantities are not numbers get nulls there."""
    cells = [F.trim(F.get("cells", i)) for i in range(len(CONVERSION_COLUMNS))]
    return rows.select(
        "path", "row_no", cells[0].alias("parent_id"),
        F.expr("try_cast(trim(get(cells, 1)) AS DECIMAL(18,4))").alias("parent_qty"),
        F.expr("try_cast(trim(get(cells, 2)) AS DECIMAL(18,4))").alias("factor"),
        cells[3].alias("child_id"),
        F.expr("try_cast(trim(get(cells, 4)) AS DECIMAL(18,4))").alias("child_qty"))


def import_prices(rows: DataFrame, item: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prices, rejects) from price list rows ``(path, row_no, cells)``: item id, date and price below a header row.

    A row without a price or a date, or whose id is not in the catalog (compared exactly), is rejected with a reason.
    """
    known = bounded_broadcast(item.select("item_id", F.lit(True).alias("_known")))
    read = rows.where("row_no > 1").select(
        "path", "row_no", F.get("cells", F.lit(0)).alias("item_id"), F.expr("try_cast(get(cells, 1) AS DATE)").alias("dated"),
        F.expr("try_cast(trim(get(cells, 2)) AS DECIMAL(18,2))").alias("price")).join(known, "item_id", "left")
    reason = F.when(F.col("price").isNull(), "no_price").when(F.col("_known").isNull(), "unknown_item").when(F.col("dated").isNull(), "no_date")
    read = read.withColumn("reason", reason).drop("_known")
    rejects = read.where("reason is not null").select(file_name().alias("workbook"), "row_no", "item_id", "dated", "price", "reason")
    return read.where("reason is null").drop("reason"), rejects


def latest_prices(prices: DataFrame, item: DataFrame) -> DataFrame:
    """Each priced item's latest price, the highest of its day, with the price it had and how many prices were read."""
    latest = prices.groupBy("item_id").agg(F.max(F.struct("dated", "price")).alias("_latest"), F.count(F.lit(1)).alias("prices"))
    return latest.join(item.select("item_id", "unit_price"), "item_id").select(
        "item_id", F.col("_latest.dated").alias("effective_on"), F.col("unit_price").alias("old_price"), F.col("_latest.price").alias("new_price"), "prices")
