"""Receivables: charge invoices billed as salary advances, and keyed upserts of downloaded partner and account
feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.operators.numbering import assign_document_numbers

M18 = DecimalType(18, 2)
CANCELLED = "3"


def unbilled_charges(charge_invoice: DataFrame, sales: DataFrame, start: str, end: str) -> DataFrame:
    """Unbilled invoices whose sale is not cancelled and dated in [start, end], with the net amount (amount
    minus the three discounts; null when any is null).  ``sales`` are de-duplicated sale rows."""
    s = sales.filter(F.col("status").isNotNull() & (F.col("status") != CANCELLED)
                     & F.col("txn_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    s = s.select(F.col("sale_no").alias("source_no"), "txn_date")
    inv = charge_invoice.filter(F.col("billed") == F.lit(False))
    out = inv.join(s, "source_no", "inner")
    net = F.col("amount") - (F.col("discount") + F.col("vat_discount") + F.col("disability_discount"))
    return out.select("invoice_no", "client_id", "client_name", "charge_no", "amount", net.cast(M18).alias("net"),
                      "txn_date", "source_no")


def charges_to_advances(charges: DataFrame, year_code: str, approved_on: str) -> tuple[DataFrame, DataFrame]:
    """(advances, rejects).  One advance per charge with a net amount, numbered per source-sale branch prefix
    in (charge number, invoice number) order; charges with a null net are rejected and stay unbilled."""
    ok = charges.filter(F.col("net").isNotNull()).withColumn("_prefix", F.substring("source_no", 1, 4))
    numbered = assign_document_numbers(ok, "_prefix", ["charge_no", "invoice_no"], year_code,
                                       number_col="advance_no")
    advances = numbered.select(
        "advance_no", F.col("client_id").alias("employee_id"), F.col("net").alias("amount"), "txn_date",
        F.col("invoice_no").alias("source_no"), F.lit(approved_on).cast("date").alias("approved_on"))
    rejects = charges.filter(F.col("net").isNull()).select("invoice_no", F.lit("null_net").alias("reason"))
    return advances, rejects


def mark_billed(charge_invoice: DataFrame, advances: DataFrame, run_time: str) -> DataFrame:
    """Invoices with ``billed`` set and ``billed_at`` stamped for those turned into advances."""
    done = advances.select(F.col("source_no").alias("_inv"), F.lit(True).alias("_done"))
    out = charge_invoice.join(done, charge_invoice["invoice_no"] == done["_inv"], "left")
    hit = F.col("_done").isNotNull()
    return (out.withColumn("billed", F.when(hit, F.lit(True)).otherwise(F.col("billed")))
            .withColumn("billed_at", F.when(hit, F.lit(run_time).cast("timestamp_ntz"))
                        .otherwise(F.col("billed_at")))
            .select(*charge_invoice.columns))


def keyed_upsert(target: DataFrame, feed: DataFrame, key: str, order: list[str], insert_only: list[str],
                 updatable: list[str]) -> DataFrame:
    """Apply a downloaded feed to a keyed table.

    A new key is inserted: its first feed row (in ``order``) supplies the insert-only columns, its last row the
    updatable ones.  A known key keeps its insert-only columns and takes the updatable columns of its last feed
    row, nulls included (an incoming null overwrites).  Keys absent from the feed are unchanged.  ``action``
    tells which.  The feed is reduced to one row per key with ``min_by``/``max_by`` before the join, so a key
    repeated many times in the feed never meets the join more than once.
    """
    pos = F.struct(*order)
    first = F.min_by(F.struct(*insert_only), pos).alias("_first")
    last = F.max_by(F.struct(*updatable), pos).alias("_last")
    per_key = feed.groupBy(key).agg(first, last)
    out = target.withColumn("_known", F.lit(True)).join(per_key, key, "full_outer")
    known = F.col("_known").isNotNull()
    in_feed = F.col("_last").isNotNull()
    cols = [F.col(key)]
    for c in insert_only:
        cols.append(F.when(known, F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c))
    for c in updatable:
        cols.append(F.when(in_feed, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
    action = (F.when(known & in_feed, F.lit("updated")).when(known, F.lit("unchanged"))
              .otherwise(F.lit("inserted")))
    return out.select(*cols, action.alias("action"))
