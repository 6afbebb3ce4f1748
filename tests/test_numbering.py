"""Document numbering against a brute-force count over made-up rows: a hot prefix, a null prefix, null dates and
issued numbers from this and another year."""

from __future__ import annotations

import random

from storeledger.operators.numbering import assign_document_numbers

YEAR = "25"


def _rows(seed: int = 11):
    rng = random.Random(seed)
    prefixes = ["HOT1"] * 200 + ["AB01", "CD02", None] * 15
    return [(p, rng.choice([None, 3, 4, 9, 12]), f"S{i:05d}") for i, p in enumerate(prefixes)]


# Issued numbers (made up): this year's highest per prefix counts, other years and unreadable sequences do not.
ISSUED = ["HOT125000041", "HOT125000007", "HOT124000900", "AB0125000003", "AB0125xx9999", "ZZ9925000005"]


def _brute(rows):
    last = {}
    for n in ISSUED:
        if n[4:6] == YEAR and n[6:].isdigit():
            last[n[:4]] = max(last.get(n[:4], 0), int(n[6:]))
    out = {}
    for prefix in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == prefix), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for pos, r in enumerate(mine, 1):
            out[r[2]] = None if prefix is None else f"{prefix}{YEAR}{last.get(prefix, 0) + pos:06d}"
    return out


def test_numbers_continue_after_issued_ones(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "prefix string, day int, doc string")
    issued = spark.createDataFrame([(n,) for n in ISSUED], "document_no string")
    got = assign_document_numbers(df, "prefix", ["day", "doc"], YEAR, existing=issued,
                                  existing_col="document_no")
    assert {r["doc"]: r["document_no"] for r in got.collect()} == _brute(rows)
    assert got.count() == len(rows)
