"""Ordered per-key computations that stay parallel when one key is hot.

A ledger-style running balance needs all rows of a (branch, item) key in order.  A plain window partitioned by
the key sends the whole key to one task, and the best-selling item can hold a large share of all rows.  These
helpers split each key by a bucket that follows the ordering (the business date, or a range of ledger numbers):
each (key, bucket) is processed in its own window partition, and an offset per (key, bucket) -- the aggregate
of all earlier buckets, computed on the small per-bucket table -- is combined back in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import new_run_folder

LEDGER_BUCKET_ROWS = 4096  # ledger numbers per bucket when the order is by ledger number alone


def _by_key(keys: list[str]):
    """Window over the per-bucket table: per key, or over all buckets when there is no key (the per-bucket
    table is small, so one ordered partition of it is cheap)."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _bucketed(df: DataFrame, order: list[str], bucket: Column | None) -> tuple[DataFrame, str]:
    if bucket is None:
        return df, order[0]
    return df.withColumn("_bucket", bucket), "_bucket"


def _with_match_columns(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Add two never-null columns per column of ``cols`` (its value as text, or '' when null, and whether it is
    null), so that a plain equi-join on them matches nulls to nulls.  Joining and then windowing on the same
    added columns lets the window reuse the join's partitioning instead of shuffling again."""
    names = []
    for i, c in enumerate(cols):
        df = (df.withColumn(f"_mv{i}", F.coalesce(F.col(c).cast("string"), F.lit("")))
                .withColumn(f"_mn{i}", F.col(c).isNull()))
        names += [f"_mv{i}", f"_mn{i}"]
    return df, names


def running_totals(df: DataFrame, keys: list[str], order: list[str], value: str | Column,
                   number_col: str = "seq", total_col: str = "running",
                   bucket: Column | None = None) -> DataFrame:
    """Add ``number_col`` (1, 2, ... per key in ``order``) and ``total_col`` (running sum of ``value`` up to
    and including the row; nulls count as 0).  Null keys form a key of their own.

    ``bucket`` must never decrease along ``order`` within a key; it defaults to the first ordering column.
    ``order`` must be a total order within a key.
    """
    df, b = _bucketed(df, order, bucket)
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    df, match = _with_match_columns(df.withColumn("_value", v), [*keys, b])
    per_key = match[:2 * len(keys)]
    per_bucket = df.groupBy(*match, b).agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_v"))
    earlier = _by_key(per_key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *match,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_v").over(earlier), F.lit(0)).alias("_v_before"),
    )
    within = Window.partitionBy(*match).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.join(offsets, match, "inner")
    out = (out.withColumn(number_col, F.row_number().over(within) + F.col("_n_before"))
              .withColumn(total_col, F.sum("_value").over(running) + F.col("_v_before")))
    return out.drop("_n_before", "_v_before", "_value", "_bucket", *match)


def max_before(df: DataFrame, keys: list[str], order: list[str], value: str, out_col: str,
               bucket: Column | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value`` among the key's rows strictly before each row in ``order``
    (null for the first row).  Bucketing as in ``running_totals``."""
    df, b = _bucketed(df, order, bucket)
    df, match = _with_match_columns(df, [*keys, b])
    per_key = match[:2 * len(keys)]
    per_bucket = df.groupBy(*match, b).agg(F.max(value).alias("_m"))
    earlier = _by_key(per_key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*match, F.max("_m").over(earlier).alias("_m_before"))
    within = Window.partitionBy(*match).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(offsets, match, "inner")
    out = out.withColumn(out_col, F.greatest(F.max(value).over(within), F.col("_m_before")))
    return out.drop("_m_before", "_bucket", *match)


def ledger_bucket(col: str = "ledger_no") -> Column:
    """Bucket for an ordering by ledger number alone."""
    return F.floor(F.col(col) / LEDGER_BUCKET_ROWS)


def global_row_number(df: DataFrame, order: list[str], out_col: str = "row_no", keys: list[str] | None = None,
                      few_keys: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 1, 2, ... in ``order`` (ascending, nulls first) over the whole table, or per ``keys``
    when given, with a single shuffle and without ordering the table, or any one key, in one task.

    Rows are range-partitioned on (keys, order) -- equal values share a range, Spark samples the boundaries so
    ranges hold similar numbers of rows, and a key with many rows spans several ranges -- and sorted within
    each range, where a row's position comes from ``monotonically_increasing_id``.  A row's number is its
    position less the position of its (key, range)'s first row, plus the key's row count in earlier ranges.
    Those offsets form a table with one row per (key, range): at most the number of keys plus the number of
    ranges.  It is broadcast without keys, or with ``few_keys`` (the caller's keys come from a size-checked
    dimension); otherwise it is joined by key and adaptive execution broadcasts it when it turns out small.
    ``order`` should be a total order within a key; rows that tie get consecutive numbers in either order.
    """
    keys = list(keys or [])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_range", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)))
    # Both uses below must see the same ranges.  Their edges are sampled anew in each run of the plan, so the rows are
    # written once.
    path = new_run_folder(df.sparkSession, "row-numbers")
    ranged.write.parquet(path)
    ranged, match = _with_match_columns(df.sparkSession.read.parquet(path), keys)
    sizes = ranged.groupBy(*match, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = _by_key(match).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*match, "_range", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    if few_keys or not keys:
        offsets = F.broadcast(offsets)
    out = ranged.join(offsets, [*match, "_range"], "inner")
    number = F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(1)
    return out.withColumn(out_col, number.cast("bigint")).drop("_range", "_pos", "_first", "_before", *match)
