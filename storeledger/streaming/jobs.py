"""The streaming jobs.

* ``sales_intake``: replicated sales into a clean table, one row per sale however often it is resent.
* ``daily_terminal_totals``: register totals per terminal and day, updated as shifts arrive, late ones included.
* ``first_seen_items``: each active item the first time a branch sells it.
* ``sales_consumption``: stock consumption as sales and their lines arrive, each sale counted once.
* ``document_outbox``: sale and charge-invoice documents built and delivered as their headers arrive.

De-duplication and grouping state lives in Spark's state store (bounded by sales, by terminals x days, and by
branches x items respectively); consumption keeps its state as tables written per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from storeledger.functions import bounded_broadcast, branch_of, spread
from storeledger.operators import consumption as C
from storeledger.operators import replication as D
from storeledger.sources.delivery import Transport, deliver_documents
from storeledger.streaming.common import read_batches, run_available, write_batch

EXACT = DecimalType(37, 8)
Q18 = DecimalType(18, 4)


def sales_intake(sales: DataFrame, target: str, checkpoint: str, horizon: str | None = None) -> None:
    """Write each arriving sale once.  Without ``horizon`` every sale number seen stays in the state store; with
    one (for example ``"90 days"``), a copy arriving later than that after the sale date is no longer
    recognised, which bounds the state."""
    cols = ["sale_no", "txn_date", "total", "status", "terminal_id"]
    if horizon:
        s = sales.withColumn("_event", F.col("txn_date").cast("timestamp")).withWatermark("_event", horizon)
        deduped = s.dropDuplicatesWithinWatermark(["sale_no"]).select(*cols)
    else:
        deduped = sales.dropDuplicates(["sale_no"]).select(*cols)
    run_available(deduped, checkpoint, lambda df, bid: write_batch(df, target, bid))


def latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key written by the latest batch (update-mode outputs)."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*cols), "batch_id").alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


TOTAL_MEASURES = ["sales", "discount", "returns"]


def daily_terminal_totals(shifts: DataFrame, target: str, checkpoint: str) -> None:
    """Closed shifts per terminal and day with running sums, written in update mode: each batch writes the
    days it changed.  No day is ever closed to updates, so a shift closed days late updates its own day."""
    agg = (shifts.filter(F.col("status") == "2").groupBy("terminal_id", "business_date")
           .agg(F.count(F.lit(1)).alias("shifts"), *[F.sum(m).alias(m) for m in TOTAL_MEASURES]))
    run_available(agg, checkpoint, lambda df, bid: write_batch(df, target, bid), output_mode="update")


def first_seen_items(lines: DataFrame, item: DataFrame, target: str, checkpoint: str) -> None:
    """Emit each (branch, active item) once, with the sale whose line first brought it in."""
    active = bounded_broadcast(item.filter(F.col("active") == F.lit(True)).select("item_id"))
    pairs = (lines.join(active, "item_id", "left_semi")
             .select(branch_of("sale_no").alias("branch_code"), "item_id", F.col("sale_no").alias("first_sale_no"))
             .dropDuplicates(["branch_code", "item_id"]))
    run_available(pairs, checkpoint, lambda df, bid: write_batch(df, target, bid))


def _arrivals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale headers and sale lines as one stream of arrivals with a common shape."""
    s = sales.select(F.lit("sale").alias("kind"), "sale_no", F.lit(None).cast("bigint").alias("entry_no"),
                     "status", "txn_date", F.lit(None).cast("string").alias("item_id"),
                     F.lit(None).cast("string").alias("sign"), F.lit(None).cast(Q18).alias("quantity"))
    li = lines.select(F.lit("line").alias("kind"), "sale_no", "entry_no", F.lit(None).cast("string").alias("status"),
                      F.lit(None).cast("date").alias("txn_date"), "item_id", "sign",
                      F.col("quantity").cast(Q18).alias("quantity"))
    return s.unionByName(li)


def arrived_pairs(new_lines: DataFrame, old_lines: DataFrame, new_sales: DataFrame, old_sales: DataFrame) -> DataFrame:
    """Lines with their sales, for each pair of which at least one is new."""
    return (spread(new_lines, "sale_no").join(old_sales.unionByName(new_sales), "sale_no", "inner")
            .unionByName(spread(old_lines, "sale_no").join(new_sales, "sale_no", "inner")))


def sales_consumption(sales: DataFrame, lines: DataFrame, item: DataFrame, item_component: DataFrame,
                      branch: DataFrame, work: str, checkpoint: str) -> None:
    """Consumption of arriving sales, counted once per sale.

    Consumption is linear in the lines, so each (line, sale) pair contributes as soon as both have arrived:
    per batch, new lines meet all stored sales, and stored lines meet the batch's new sales.  Stored sales and
    lines (``<work>/sales``, ``<work>/lines``) are the de-duplication state; contributions per batch go to
    ``<work>/consumption``.  Every write is keyed by batch id, so a replayed batch recomputes exactly its own
    rows against the state of earlier batches.
    """
    spark = sales.sparkSession
    sales_dir, lines_dir, out_dir = (os.path.join(work, n) for n in ("sales", "lines", "consumption"))
    sale_schema = StructType([StructField("sale_no", StringType()), StructField("status", StringType()),
                              StructField("txn_date", sales.schema["txn_date"].dataType)])
    line_schema = StructType([StructField("sale_no", StringType()),
                              StructField("entry_no", lines.schema["entry_no"].dataType),
                              StructField("item_id", StringType()), StructField("sign", StringType()),
                              StructField("quantity", Q18)])
    flags = C.item_flags(item)
    recipes = C.recipe_rows(item_component, item).filter("usable").select(
        F.col("item_id").alias("_parent"), "component_id", "recipe_qty")
    branches = C.branch_lookup(branch).select("_branch")

    def handle(batch: DataFrame, batch_id: int) -> None:
        old_sales = read_batches(spark, sales_dir, sale_schema, before=batch_id).drop("batch_id")
        old_lines = read_batches(spark, lines_dir, line_schema, before=batch_id).drop("batch_id")
        new_sales = (batch.filter(F.col("kind") == "sale").select(*sale_schema.names)
                     .dropDuplicates(["sale_no"]).join(old_sales.select("sale_no"), "sale_no", "left_anti"))
        new_lines = (batch.filter(F.col("kind") == "line").select(*line_schema.names)
                     .dropDuplicates(["sale_no", "entry_no"])
                     .join(old_lines.select("sale_no", "entry_no"), ["sale_no", "entry_no"], "left_anti"))
        write_batch(new_sales, sales_dir, batch_id)
        write_batch(new_lines, lines_dir, batch_id)
        new_sales = spark.read.parquet(os.path.join(sales_dir, f"batch_id={batch_id}"))
        new_lines = spark.read.parquet(os.path.join(lines_dir, f"batch_id={batch_id}"))
        pairs = arrived_pairs(new_lines, old_lines, new_sales, old_sales)
        valid = pairs.filter(F.col("status").isNotNull() & (F.col("status") != C.CANCELLED)
                             & (F.col("sign") == C.SOLD_SIGN) & F.col("item_id").isNotNull()
                             & (F.col("item_id") != ""))
        valid = valid.join(flags, "item_id", "left").withColumn("has_bom", F.coalesce("has_bom", F.lit(False)))
        direct = valid.filter(~F.col("has_bom")).select("sale_no", "item_id",
                                                        F.col("quantity").cast(EXACT).alias("quantity"))
        bom = valid.filter("has_bom").join(recipes, F.col("item_id") == F.col("_parent"), "inner").select(
            "sale_no", F.col("component_id").alias("item_id"),
            (F.col("quantity") * F.col("recipe_qty").cast(Q18)).cast(EXACT).alias("quantity"))
        used = direct.unionByName(bom).join(branches, branch_of("sale_no") == F.col("_branch"), "left")
        contrib = used.groupBy(F.col("_branch").alias("branch_code"), "item_id").agg(
            F.sum("quantity").cast("decimal(38,8)").alias("quantity"))
        write_batch(contrib, out_dir, batch_id)

    run_available(_arrivals(sales, lines), checkpoint, handle)


def consumption_totals(spark, work: str) -> DataFrame:
    """Total consumed quantity per (branch, item) over every batch processed so far."""
    schema = StructType([StructField("branch_code", StringType()), StructField("item_id", StringType()),
                         StructField("quantity", DecimalType(38, 8))])
    rows = read_batches(spark, os.path.join(work, "consumption"), schema)
    return rows.groupBy("branch_code", "item_id").agg(F.round(F.sum("quantity"), 4).cast(Q18).alias("quantity"))


def document_outbox(headers: DataFrame, kind: str, sale: DataFrame, sale_line: DataFrame,
                    transport: Transport, work: str, checkpoint: str) -> None:
    """Build and deliver documents as headers arrive (``kind`` 'sale' or 'charge_invoice'), keeping each
    batch's responses and the rows acknowledged by them under ``work``.  Children (lines, source sales) are
    read from the stored tables when the header's batch runs."""
    key = "sale_no" if kind == "sale" else "invoice_no"
    flag = "uploaded" if kind == "sale" else "sent"

    def handle(batch: DataFrame, batch_id: int) -> None:
        pending = batch.filter(F.col(flag) == F.lit(False)).dropDuplicates([key])
        if kind == "sale":
            docs = D.sale_documents(pending, sale_line)
        else:
            docs = D.charge_invoice_documents(pending, sale, sale_line)
        responses_path = os.path.join(work, "responses", f"batch_id={batch_id}")
        responses = deliver_documents(docs, key, transport, responses_path + "-attempt-" + _attempt())
        acked = D.apply_acknowledgements(pending, responses, key, flag)
        write_batch(acked, os.path.join(work, "acknowledged"), batch_id)

    run_available(headers, checkpoint, handle)


def _attempt() -> str:
    import uuid
    return uuid.uuid4().hex[:8]
