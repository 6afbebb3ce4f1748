"""Upload runs deliver every document once per run, keep every response and flag only acknowledged rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from storeledger.operators import uploads as U
from storeledger.plans.publishing import with_changes
from storeledger.sources.delivery import Outbox
from storeledger.sources.tables import Tables
from tests.conftest import data_root


def failing_on_seven(keys, documents):
    """A made-up head office that rejects keys ending in 7."""
    return [json.dumps({"result": "error" if k.endswith("7") else "success", "sale_no": k}) for k in keys]


def test_upload_sales_flags_acknowledged_and_sends_items(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    run = U.upload_sales(t.clean("sale"), t.clean("sale_line"), t.branch, t.item, "2024-06-01",
                         failing_on_seven, Outbox(os.path.join(scratch_dir, "items")),
                         os.path.join(scratch_dir, "run"), "2025-01-01 00:00:00")
    docs = run.documents.count()
    assert run.responses.count() == docs > 0
    acked = run.acknowledged.collect()
    assert len(acked) == docs
    failed = {r.sale_no for r in acked if r.sale_no.endswith("7")}
    assert failed and {r.sale_no for r in acked if not r.new_uploaded} == failed
    assert {str(r.uploaded_at) for r in acked if r.new_uploaded} == {"2025-01-01 00:00:00"}
    sent_items = spark.read.json(os.path.join(scratch_dir, "items", "*"))
    assert sent_items.count() == spark.read.parquet(os.path.join(scratch_dir, "run", "item_responses")).count() > 0

    # the next run sends only the sales that failed
    flags = {"uploaded": "new_uploaded", "uploaded_at": "uploaded_at"}
    again = U.upload_sales(with_changes(t.clean("sale"), run.acknowledged, ["sale_no"], flags), t.sale_line, t.branch, t.item,
                           "2024-06-01", Outbox(os.path.join(scratch_dir, "sales")), Outbox(os.path.join(scratch_dir, "items2")),
                           os.path.join(scratch_dir, "run2"), "2025-01-02 00:00:00")
    assert {r.sale_no for r in again.documents.collect()} == failed


def test_upload_catalog_keeps_every_response(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    run = U.upload_catalog(t.item, Outbox(os.path.join(scratch_dir, "out")),
                           os.path.join(scratch_dir, "run"))
    active = t.item.filter(F.col("active")).count()
    assert run.responses.count() == active
    assert run.responses.select("item_id").distinct().count() == active
