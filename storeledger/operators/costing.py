"""What sold stock had cost, at the prices of the deliveries it came from.

The stock of a branch and item is laid out on a line, once in the order in which it came and once in the order in which it left.
Where a delivery and an issue cover the same stretch, that much of the issue came from that delivery.  Cutting the line at the ends
of both gives every such stretch exactly once.  Busy items are cut into sections of the line, so no task handles all of one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.windows import running_totals
from storeledger.operators.ledger import KEY
from storeledger.session import ensure_checkpoint_dir

SECTION_ROWS = 4096  # deliveries and issues in one section of the line, on average
SOLD = "sold"


def _ends(rows: DataFrame, quantity: str, name: str, *columns: str) -> DataFrame:
    """Where each row's stretch of the line ends, with ``columns`` of the row in a struct called ``name``."""
    placed = running_totals(rows.where(F.col(quantity) > 0), KEY, ["txn_date", "ledger_no"], quantity, total_col="end")
    end = F.col("end").cast("decimal(28,4)")
    return placed.select(*KEY, end.alias("end"), F.struct(end.alias("end"), *columns).alias(name))


def issued_stock(stock_ledger: DataFrame) -> DataFrame:
    """Every issue of the ledger cut into the parts that came from one delivery each, oldest first: ``quantity``, the ``issue`` (txn_date,
    sold) and the ``delivery`` (purchase_price, expires_on; null for what was issued beyond all deliveries)."""
    sold = F.coalesce(F.lower(F.trim("source_code")) == SOLD, F.lit(False))
    ends = _ends(stock_ledger, "qty_in", "delivery", "purchase_price", "expires_on").unionByName(
        _ends(stock_ledger.withColumn("sold", sold), "qty_out", "issue", "txn_date", "sold"), allowMissingColumns=True)
    ensure_checkpoint_dir(stock_ledger.sparkSession)
    ends = ends.checkpoint()  # read three times below

    sizes = ends.groupBy(*KEY).agg(F.max("end").alias("_length"), F.ceil(F.count(F.lit(1)) / SECTION_ROWS).alias("_sections"))
    section = F.floor(F.col("end").cast("double") / F.col("_length").cast("double") * F.col("_sections"))
    ends = ends.join(sizes, KEY).withColumn("section", section).drop("_length", "_sections")

    by_key = Window.partitionBy(*KEY).orderBy("section")
    before, after = by_key.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*KEY).orderBy(F.desc("section")).rowsBetween(
        Window.unboundedPreceding, -1)
    around = ends.groupBy(*KEY, "section").agg(F.max("end").alias("end"), F.min("delivery").alias("delivery"), F.min("issue").alias("issue")).select(
        *KEY, "section", F.max("end").over(before).alias("_before"), F.min("delivery").over(after).alias("_delivery"),
        F.min("issue").over(after).alias("_issue"))

    # Seen from the end of the line, the delivery and the issue met last are those that cover the stretch.
    backwards = Window.partitionBy(*KEY, "section").orderBy(F.desc("end"))
    met = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.lead("end").over(backwards), F.col("_before"), F.lit(0))
    return ends.join(around, [*KEY, "section"]).select(
        *KEY, (F.col("end") - start).cast("decimal(28,4)").alias("quantity"), F.coalesce(F.min("issue").over(met), F.col("_issue")).alias("issue"),
        F.coalesce(F.min("delivery").over(met), F.col("_delivery")).alias("delivery")).where("quantity > 0 and issue is not null")


def cost_of_sales(stock_ledger: DataFrame) -> DataFrame:
    """Per branch, item and month: how much was sold, how much of it has no known price, what the rest had cost, and how much had
    expired when it was sold."""
    def part(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("quantity"))), F.lit(0)).cast("decimal(28,4)")

    price = F.col("delivery.purchase_price")
    return issued_stock(stock_ledger).where("issue.sold").groupBy(*KEY, F.trunc("issue.txn_date", "month").alias("month")).agg(
        F.sum("quantity").cast("decimal(28,4)").alias("sold"), part(price.isNull()).alias("uncosted"),
        F.round(F.coalesce(F.sum(F.col("quantity") * price), F.lit(0)), 2).cast("decimal(28,2)").alias("cost"),
        part(F.col("delivery.expires_on") < F.col("issue.txn_date")).alias("expired"))
