"""Publishing what a run changed: its rows and the next version of each table that they change."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import new_run_folder
from storeledger.sources.snapshots import Changes, write_snapshot


def publish(rows: DataFrame, job: str, tables: Callable[[DataFrame], dict[str, DataFrame | Changes]], root: str | None = None) -> DataFrame:
    """Write ``rows`` once, then the tables that ``tables`` derives from them as one snapshot, and return the rows as written.

    Readers see either all tables of the run or none.
    """
    spark = rows.sparkSession
    root = root or new_run_folder(spark, job)
    path = os.path.join(root, f"rows-{uuid.uuid4().hex[:8]}")
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    write_snapshot(tables(written), root, job)
    return written


def with_changes(table: DataFrame, changes: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``table`` with each of ``columns`` (column: column of ``changes``) replaced in the rows whose keys changed."""
    new = changes.select(*keys, F.struct(*[F.col(c).alias(name) for name, c in columns.items()]).alias("_new"))
    joined = table.join(new.dropDuplicates(keys), keys, "left")
    return joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in columns else F.col(c) for c in table.columns])


def as_rows_of(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with exactly the columns of ``table``; columns that they lack are null."""
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(table.schema[c].dataType).alias(c)
                         for c in table.columns])
