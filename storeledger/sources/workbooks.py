"""Folders of workbooks as DataFrames, and DataFrames as workbooks.

Reading: ``binaryFile`` lists the folder and ships each file's bytes to a task, where ``mapInArrow`` decodes it
into positional rows ``(path, sheet, row_no, cells)``; cells are text (or null) and are typed downstream with
``try_cast``.  A workbook is decoded inside one task, since a zip archive cannot be split, but a few rows at a time.

Writing: Spark brings the rows of each of the caller's keys together in order, and each key's rows stream into one
workbook in a folder every executor can reach.  No task holds all rows of a workbook in memory.  A name that already holds a different workbook gets
a ``-n`` suffix, and nothing is ever overwritten.  A workbook is written to a hidden part file and then linked
under its name in one step, so readers never see half a file; a name that already holds the same bytes is the
same workbook, written by an earlier attempt of the task, and is kept, so a retried task adds no copy.
"""

from __future__ import annotations

import datetime as dt
import filecmp
import os
import uuid
from collections.abc import Callable
from decimal import Decimal
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from storeledger.sources import xlsx
from storeledger.sources.files import mounted

ROW_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sheet", IntegerType()),
    StructField("sheet_name", StringType()), StructField("row_no", IntegerType()),
    StructField("cells", ArrayType(StringType())),
])
ROWS_AT_ONCE = 5_000


def read_workbooks(spark: SparkSession, folder: str, sheet: int | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook in ``folder`` (0-based ``sheet`` index, or all sheets)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path",
                                                                                                  "content")

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for index, (name, rows) in enumerate(xlsx.stream_sheets(content.as_py())):
                    while sheet in (None, index) and (some := list(islice(rows, ROWS_AT_ONCE))):
                        numbers, cells = zip(*some)
                        n = len(some)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([path.as_py()] * n, pa.string()), pa.array([index] * n, pa.int32()), pa.array([name] * n, pa.string()),
                            pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))], ROW_SCHEMA.names)

    return files.mapInArrow(decode, ROW_SCHEMA)


MANIFEST = StructType([StructField("workbook", StringType()), StructField("path", StringType()),
                       StructField("rows", LongType())])


def _publish(folder: str, name: str, save: Callable[[BinaryIO], None]) -> str:
    """Store what ``save`` writes as ``name`` (or ``name-1``, ``name-2`` ... when taken by other bytes) in ``folder`` and
    return its path; a name already holding exactly the same bytes is returned as it is."""
    stem, ext = os.path.splitext(name)
    part = os.path.join(folder, f".{stem}.{uuid.uuid4().hex}.part")
    with open(part, "xb") as fh:
        try:
            save(fh)
        except BaseException:
            os.unlink(part)
            raise
    try:
        n = 0
        while True:
            candidate = os.path.join(folder, f"{stem}{'' if n == 0 else f'-{n}'}{ext}")
            try:
                os.link(part, candidate)
                return candidate
            except FileExistsError:
                if filecmp.cmp(part, candidate, shallow=False):
                    return candidate
                n += 1
    finally:
        os.unlink(part)


def _parser(kind: DataType) -> Callable[[str], object]:
    """What turns a column's text into the value of its cell."""
    if isinstance(kind, DateType):
        return dt.date.fromisoformat
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return dt.datetime.fromisoformat
    if isinstance(kind, BooleanType):
        return "true".__eq__
    return Decimal if isinstance(kind, NumericType) else str


def write_workbooks(rows: DataFrame, by: str, order: list[str], header: list[str], folder: str,
                    sheet_name: str = "Sheet1", with_header: bool = True) -> DataFrame:
    """One workbook per value of ``by`` (named ``<value>.xlsx``): a header row (unless ``with_header`` is
    false), then the group's rows in ``order`` with the columns of ``header``.  Numbers, booleans, dates and times (to the
    second) become cells of their kind, nulls empty cells.  Returns a manifest (workbook, path, rows)."""
    folder = mounted(folder)
    parsers = [_parser(rows.schema[c].dataType) for c in header]
    keys, cells = [f"order_{i}" for i in range(len(order))], [f"cell_{i}" for i in range(len(header))]

    def write(batches):
        os.makedirs(folder, exist_ok=True)
        texts = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for book, group in groupby(texts, key=itemgetter(0)):
            written = count()
            body = ([None if text is None else parse(text) for parse, text in zip(parsers, row[1:])]
                    for row, _ in zip(group, written))
            sheet = chain([header] if with_header else [], body)
            path = _publish(folder, f"{book}.xlsx", lambda out: xlsx.save_workbook(out, [(sheet_name, sheet)]))
            yield pa.RecordBatch.from_pydict({"workbook": [str(book)], "path": [path], "rows": pa.array([next(written)], pa.int64())})

    # Cells travel as text, so that whole numbers beside nulls and long decimals arrive unchanged.
    text = rows.select(F.col(by).cast("string").alias("book"), *[F.col(c).alias(key) for c, key in zip(order, keys)],
                       *[F.col(c).cast("string").alias(cell) for c, cell in zip(header, cells)])
    # With a fixed number of partitions small workbooks stay spread over the tasks; cells settle the order of equal keys.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = text.repartition(tasks, "book").sortWithinPartitions("book", *[F.col(key).asc_nulls_last() for key in keys], *cells)
    return ordered.select("book", *cells).mapInArrow(write, MANIFEST)
