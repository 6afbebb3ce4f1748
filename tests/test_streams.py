"""Streams processed in several micro-batches with a stop and restart equal their batch forms."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storeledger.operators import consumption as C
from storeledger.plans import register as PZ
from storeledger.sources.tables import Tables, distinct_rows
from storeledger.streaming import jobs as S
from storeledger.streaming.common import file_stream, read_batches
from tests.conftest import data_root
from tests.helpers import spark_rows


def split_table(src: str, dest: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dest`` (rows dealt round-robin, so late rows land in early and
    late files alike); the first file is written again at the end as a resent copy."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    position = np.arange(table.num_rows) % parts
    paths = []
    for k in range(parts):
        part = table.filter(pa.array(position == k))
        path = os.path.join(dest, f"part-{k}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    if repeat_first:
        pq.write_table(pq.read_table(paths[0]), os.path.join(dest, f"part-{parts}.parquet"))
    return paths


def stage(src_folder, table, dest, parts):
    """Stage the table's files in a holding folder; ``release(n)`` moves the first n into the stream folder."""
    hold = dest + "-hold"
    split_table(os.path.join(src_folder, f"{table}.parquet"), hold, parts)
    os.makedirs(dest, exist_ok=True)
    names = sorted(os.listdir(hold), key=lambda n: int(n.split("-")[1].split(".")[0]))

    def release(n):
        for name in names[:n]:
            if not os.path.exists(os.path.join(dest, name)):
                os.link(os.path.join(hold, name), os.path.join(dest, name))
    return release, len(names)


@pytest.fixture
def sf(spark):
    return os.path.join(data_root(), "odd")


def test_sales_intake_across_restart(spark, sf, scratch_dir):
    src = os.path.join(scratch_dir, "sale")
    release, n = stage(sf, "sale", src, 3)
    schema = spark.read.parquet(os.path.join(sf, "sale.parquet")).schema
    target, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    release(2)
    S.sales_intake(file_stream(spark, src, schema, max_files_per_trigger=1), target, ckpt)
    release(n)
    S.sales_intake(file_stream(spark, src, schema, max_files_per_trigger=1), target, ckpt)
    cols = ["sale_no", "txn_date", "total", "status", "terminal_id"]
    got = read_batches(spark, target, spark.read.parquet(os.path.join(sf, "sale.parquet")).select(*cols).schema)
    assert got.select("batch_id").distinct().count() >= 3
    want = Tables(spark, sf).clean("sale").select(*cols)
    assert spark_rows(got.drop("batch_id")) == spark_rows(want)


def test_daily_terminal_totals_across_restart(spark, sf, scratch_dir):
    src = os.path.join(scratch_dir, "shifts")
    release, n = stage(sf, "shift_summary", src, 3)
    schema = spark.read.parquet(os.path.join(sf, "shift_summary.parquet")).schema
    target, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    release(1)
    S.daily_terminal_totals(file_stream(spark, src, schema, max_files_per_trigger=1), target, ckpt)
    release(n - 1)
    S.daily_terminal_totals(file_stream(spark, src, schema, max_files_per_trigger=1), target, ckpt)
    cols = ["terminal_id", "business_date", "shifts", *S.TOTAL_MEASURES]
    want = PZ.daily_terminal_totals(spark, sf).select(*cols)
    rows = read_batches(spark, target, want.schema)
    assert spark_rows(S.latest_rows(rows, cols[:2]).select(*cols)) == spark_rows(want)


def test_first_seen_items_emits_each_pair_once(spark, sf, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    release, n = stage(sf, "sale_line", src, 3)
    schema = spark.read.parquet(os.path.join(sf, "sale_line.parquet")).schema
    target, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    item = Tables(spark, sf).item
    release(2)
    S.first_seen_items(file_stream(spark, src, schema, max_files_per_trigger=1), item, target, ckpt)
    release(n)
    S.first_seen_items(file_stream(spark, src, schema, max_files_per_trigger=1), item, target, ckpt)
    got = spark.read.parquet(target).collect()
    pairs = [(r.branch_code, r.item_id) for r in got]
    assert len(pairs) == len(set(pairs))
    lines = Tables(spark, sf).sale_line.join(item.filter("active").select("item_id"), "item_id", "left_semi")
    want = {(r.b, r.item_id) for r in lines.select(F.substring("sale_no", 1, 4).alias("b"), "item_id")
            .distinct().collect()}
    assert set(pairs) == want
    by_pair = {(r.branch_code, r.item_id): r.first_sale_no for r in got}
    valid = {(r.sale_no, r.item_id) for r in lines.select("sale_no", "item_id").distinct().collect()}
    assert all((s, i) in valid and s[:4] == b for (b, i), s in by_pair.items())


def test_sales_consumption_equals_batch(spark, sf, scratch_dir):
    s_src, l_src = os.path.join(scratch_dir, "sale"), os.path.join(scratch_dir, "line")
    rel_s, ns = stage(sf, "sale", s_src, 3)
    rel_l, nl = stage(sf, "sale_line", l_src, 3)
    t = Tables(spark, sf)
    s_schema, l_schema = t.sale.schema, t.sale_line.schema
    work, ckpt = os.path.join(scratch_dir, "work"), os.path.join(scratch_dir, "ckpt")

    def run():
        S.sales_consumption(file_stream(spark, s_src, s_schema, max_files_per_trigger=1),
                            file_stream(spark, l_src, l_schema, max_files_per_trigger=1),
                            t.item, t.item_component, t.branch, work, ckpt)
    rel_l(2)
    rel_s(1)
    run()
    rel_s(ns)
    rel_l(nl)
    run()
    got = S.consumption_totals(spark, work)
    # the batch form with every non-cancelled sale treated as uncaptured
    sales = distinct_rows(C.not_cancelled(t.sale.select("sale_no", "txn_date", "status")), "sale")
    sales = C.with_branch(sales, t.branch).select("sale_no", "txn_date", "branch_code")
    basis = C.consumption_basis(sales, t.sale_line, t.item, t.item_component)
    want = C.branch_item_consumption(basis.consumption).select("branch_code", "item_id", "quantity")
    assert spark_rows(got) == spark_rows(want)
