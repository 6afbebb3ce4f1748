"""Upload runs: build the documents, deliver them, record the responses and flag what head office
acknowledged.  Errors leave their rows pending for the next run; the run carries on."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators import replication as D
from storeledger.sources.delivery import Outbox, Transport, deliver_documents


class UploadRun(NamedTuple):
    documents: DataFrame
    responses: DataFrame
    acknowledged: DataFrame


def _written(docs: DataFrame, run_folder: str) -> DataFrame:
    """``docs`` as stored with the run, so that sending and reporting them does not build them again."""
    path = os.path.join(run_folder, "documents")
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def upload_sales(sale: DataFrame, sale_line: DataFrame, branch: DataFrame, item: DataFrame, as_of: str,
                 transport: Transport | Outbox, item_transport: Transport | Outbox, run_folder: str, now: str) -> UploadRun:
    """Send every pending sale with its lines, flag acknowledged sales uploaded (with ``now``), and send the
    active items first seen on those sales as catalog documents."""
    pending = D.pending_sales(sale, branch, as_of).drop("cutoff")
    docs = _written(D.sale_documents(pending, sale_line), run_folder)
    responses = deliver_documents(docs, "sale_no", transport, os.path.join(run_folder, "sale_responses"))
    acked = D.apply_acknowledgements(pending, responses, "sale_no", "uploaded", "uploaded_at", now)
    seen = D.first_seen_items(pending, sale_line, item).select("item_id")
    item_docs = D.catalog_documents(item).join(seen, "item_id", "left_semi")
    deliver_documents(item_docs, "item_id", item_transport, os.path.join(run_folder, "item_responses"))
    return UploadRun(docs, responses, acked)


def upload_charge_invoices(charge_invoice: DataFrame, sale: DataFrame, sale_line: DataFrame,
                           transport: Transport | Outbox, run_folder: str) -> UploadRun:
    """Send every unsent invoice (newest first within each partition) and flag acknowledged ones sent."""
    unsent = charge_invoice.filter(F.col("sent") == F.lit(False))
    docs = _written(D.charge_invoice_documents(unsent, sale, sale_line), run_folder)
    ordered = docs.join(unsent.select("invoice_no", "modified_at"), "invoice_no").sortWithinPartitions(
        F.col("modified_at").desc()).drop("modified_at")
    responses = deliver_documents(ordered, "invoice_no", transport, os.path.join(run_folder, "responses"))
    acked = D.apply_acknowledgements(unsent, responses, "invoice_no", "sent")
    return UploadRun(docs, responses, acked)


def upload_catalog(item: DataFrame, transport: Transport | Outbox, run_folder: str) -> UploadRun:
    """Send every active item as a text-valued document and keep the responses."""
    docs = _written(D.catalog_documents(item), run_folder)
    responses = deliver_documents(docs, "item_id", transport, os.path.join(run_folder, "responses"))
    return UploadRun(docs, responses, responses.select("item_id"))


def upload_deliveries(delivery: DataFrame, sale: DataFrame, ar_ledger: DataFrame, transport: Transport | Outbox,
                      run_folder: str) -> UploadRun:
    """Send every unsent delivery (newest first within each partition) with its source sale and receivables
    ledger rows, and flag acknowledged ones sent."""
    unsent = delivery.filter(F.col("sent") == F.lit(False))
    docs = _written(D.delivery_documents(unsent, sale, ar_ledger), run_folder)
    ordered = docs.join(unsent.select("delivery_no", "stamped_at"), "delivery_no").sortWithinPartitions(
        F.col("stamped_at").desc()).drop("stamped_at")
    responses = deliver_documents(ordered, "delivery_no", transport, os.path.join(run_folder, "responses"))
    acked = D.apply_acknowledgements(unsent, responses, "delivery_no", "sent")
    return UploadRun(docs, responses, acked)
