"""Bucketed running totals against a brute-force count over made-up rows with a hot key and null keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from storeledger.functions.windows import global_row_number, max_before, running_totals


def _rows(seed: int = 7):
    rng = random.Random(seed)
    keys = ["HOT"] * 300 + ["A", "B", None] * 40
    rows = []
    for i, k in enumerate(keys):
        day = rng.choice([None, 1, 2, 3, 5, 8, 13])
        rows.append((k, day, i, rng.randint(-5, 9)))
    return rows


def _brute(rows):
    """Per key in (day, seq) order with nulls first: the 1-based position, the running sum and the largest
    value strictly before."""
    out = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        total, best = 0, None
        for n, r in enumerate(mine, 1):
            total += r[3]
            out[r[2]] = (n, total, best)
            best = r[3] if best is None else max(best, r[3])
    return out


def test_running_totals_and_max_before_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, day int, seq int, v int")
    want = _brute(rows)
    for bucket in (None, F.coalesce(F.floor(F.col("day") / 4), F.lit(-1))):
        got = running_totals(df, ["k"], ["day", "seq"], "v", number_col="n", total_col="t", bucket=bucket)
        got = max_before(got, ["k"], ["day", "seq"], "v", "best", bucket=bucket)
        assert {r.seq: (r.n, r.t, r.best) for r in got.collect()} == want


def test_running_totals_without_key(spark):
    rows = [(None, d, i, 1) for i, d in enumerate([3, 1, None, 2, 2])]
    df = spark.createDataFrame(rows, "k string, day int, seq int, v int")
    got = running_totals(df, [], ["day", "seq"], "v", number_col="n", total_col="t")
    assert [r.seq for r in got.orderBy("n").collect()] == [2, 1, 3, 4, 0]


def test_global_row_number_matches_a_sort(spark):
    # made-up rows: most share one description, some descriptions are null
    rows = [(f"id{i:04d}", None if i % 17 == 0 else ("SAME" if i % 3 else f"D{i % 11}"), i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "item_id string, description string, uses int")
    got = global_row_number(df, ["description", "uses", "item_id"], partitions=7)
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2], r[0]))
    assert [r.item_id for r in got.orderBy("row_no").collect()] == [r[0] for r in want]
    assert sorted(r.row_no for r in got.collect()) == list(range(1, 401))


def test_row_number_per_key_spans_ranges(spark):
    # made-up rows: one key holds most rows, another key is null
    rows = [("HOT" if i % 4 else ("COLD" if i % 8 else None), f"i{(i * 37) % 1000:04d}-{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, item string")
    got = global_row_number(df, ["item"], out_col="n", keys=["k"], partitions=9)
    want = {}
    for k in {r[0] for r in rows}:
        for n, r in enumerate(sorted(x[1] for x in rows if x[0] == k), 1):
            want[r] = n
    assert {r.item: r.n for r in got.collect()} == want
