"""Comparison of Spark results with DuckDB reference SQL, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str, setup: tuple[str, ...] = ()) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for statement in setup:
        con.execute(statement)
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.quantize(Decimal(1).scaleb(-8)) if v == v else v
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, int):
        return Decimal(v).quantize(Decimal(1).scaleb(-8))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def sql_rows(con, sql: str, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql: str, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = sql_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}")
    return sum(got.values())
