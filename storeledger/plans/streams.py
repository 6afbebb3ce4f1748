"""Streaming queries over a folder of tables: each run reads the table files as streams, processes whatever
has arrived, and returns the accumulated result.  Progress and state live in a fresh run folder under the
session's shared folder, so a rerun with the same folder would resume instead of starting over."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.session import new_run_folder
from storeledger.sources.delivery import Outbox
from storeledger.sources.tables import Tables, read_table
from storeledger.streaming import jobs as S
from storeledger.streaming.common import file_stream, read_batches


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The files of ``table`` in ``folder`` as a stream, with the table's declared schema; a table is one file or a folder
    of part files."""
    stored = read_table(spark, folder, table)
    name = f"{table}.parquet"
    if any(os.path.basename(os.path.dirname(path)) == name for path in stored.inputFiles()[:1]):
        return file_stream(spark, os.path.join(folder, name), stored.schema)
    return file_stream(spark, folder, stored.schema, pattern=name)


def stream_sales_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Replicated sales ingested as a stream, one row per sale number."""
    run = new_run_folder(spark, "sales-intake")
    sales = table_stream(spark, folder, "sale")
    S.sales_intake(sales, os.path.join(run, "sales"), os.path.join(run, "checkpoint"))
    schema = sales.select("sale_no", "txn_date", "total", "status", "terminal_id").schema
    return read_batches(spark, os.path.join(run, "sales"), schema).drop("batch_id")


def stream_daily_terminal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily terminal register totals kept up to date as shift summaries arrive."""
    run = new_run_folder(spark, "terminal-totals")
    shifts = table_stream(spark, folder, "shift_summary")
    S.daily_terminal_totals(shifts, os.path.join(run, "totals"), os.path.join(run, "checkpoint"))
    schema = (read_table(spark, folder, "shift_summary").groupBy("terminal_id", "business_date")
              .agg(F.count(F.lit(1)).alias("shifts"), *[F.sum(m).alias(m) for m in S.TOTAL_MEASURES]).schema)
    rows = read_batches(spark, os.path.join(run, "totals"), schema)
    return S.latest_rows(rows, ["terminal_id", "business_date"])


def stream_first_seen_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each active item emitted the first time a branch sells it, as sale lines arrive."""
    run = new_run_folder(spark, "first-seen")
    t = Tables(spark, folder)
    lines = table_stream(spark, folder, "sale_line")
    S.first_seen_items(lines, t.item, os.path.join(run, "pairs"), os.path.join(run, "checkpoint"))
    schema = t.sale_line.select(F.col("sale_no").alias("branch_code"), "item_id",
                                F.col("sale_no").alias("first_sale_no")).schema
    return read_batches(spark, os.path.join(run, "pairs"), schema).drop("batch_id")


def stream_sales_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Stock consumption per branch and item captured continuously as sales and lines arrive."""
    run = new_run_folder(spark, "consumption")
    t = Tables(spark, folder)
    S.sales_consumption(table_stream(spark, folder, "sale"), table_stream(spark, folder, "sale_line"), t.item,
                        t.item_component, t.branch, os.path.join(run, "work"), os.path.join(run, "checkpoint"))
    return S.consumption_totals(spark, os.path.join(run, "work"))


def stream_document_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Sale and charge-invoice documents delivered as their headers arrive, with the rows flagged after
    delivery (delivered to a file outbox in the run folder)."""
    run = new_run_folder(spark, "outbox")
    t = Tables(spark, folder)
    sale, lines = t.clean("sale"), t.clean("sale_line")
    out = []
    for kind, table, key, flag in (("sale", "sale", "sale_no", "uploaded"),
                                   ("charge_invoice", "charge_invoice", "invoice_no", "sent")):
        work = os.path.join(run, kind)
        S.document_outbox(table_stream(spark, folder, table), kind, sale, lines,
                          Outbox(os.path.join(work, "outbox")), work,
                          os.path.join(work, "checkpoint"))
        schema = t.raw(table).select(key, F.col(flag).alias(f"new_{flag}")).schema
        acked = read_batches(spark, os.path.join(work, "acknowledged"), schema).drop("batch_id")
        out.append(acked.select(F.lit(kind).alias("document_type"), F.col(key).alias("document_key"),
                                F.col(f"new_{flag}").alias("flagged")))
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the streams whose final result is fixed.

SALES_INTAKE_SQL = "SELECT DISTINCT sale_no, txn_date, total, status, terminal_id FROM sale"

TERMINAL_TOTALS_SQL = """
SELECT terminal_id, business_date, count(*) AS shifts, sum(sales) AS sales, sum(discount) AS discount,
       sum(returns) AS returns
FROM shift_summary WHERE status = '2' GROUP BY terminal_id, business_date
"""

STREAM_CONSUMPTION_SQL = """
WITH s AS (SELECT DISTINCT sale_no, status FROM sale WHERE status IS NOT NULL AND status <> '3'),
l AS (SELECT DISTINCT * FROM sale_line),
t AS (
  SELECT l.sale_no, l.item_id, sum(l.quantity)::DECIMAL(18,4) AS quantity,
         coalesce(max(i.has_bom::INTEGER), 0) = 1 AS has_bom
  FROM l JOIN s ON s.sale_no = l.sale_no LEFT JOIN item i ON i.item_id = l.item_id
  WHERE l.sign = '+' AND l.item_id IS NOT NULL AND l.item_id <> ''
  GROUP BY l.sale_no, l.item_id
),
cons AS (
  SELECT t.sale_no, t.item_id, t.quantity::DECIMAL(38,8) AS q FROM t WHERE NOT t.has_bom
  UNION ALL
  SELECT t.sale_no, ic.component_id, t.quantity * ic.quantity
  FROM t JOIN item_component ic ON ic.item_id = t.item_id
  WHERE t.has_bom AND ic.quantity IS NOT NULL AND ic.component_id IN (SELECT item_id FROM item)
)
SELECT b.branch_code, cons.item_id, round(sum(cons.q), 4) AS quantity
FROM cons LEFT JOIN branch b ON b.branch_code = substr(cons.sale_no, 1, 4)
GROUP BY b.branch_code, cons.item_id
"""
