"""Reading the back-office tables.

Each table is one Parquet dataset named after the table inside a folder.  The readers only declare the scan;
Catalyst pushes filters and column pruning into it.  Tables that may hold resent copies are de-duplicated on
the key that identifies a copy (copies are identical rows), which lets partial aggregation collapse copies
before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.sources.snapshots import Layer, latest_layers, read_layers

# Tables replicated from the stores can arrive more than once; these key columns identify a copy (copies are
# identical rows).  The head-office tables hold each row once and are read as they are.
COPY_KEYS = {
    "sale": ["sale_no"],
    "sale_line": ["sale_no", "entry_no"],
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop resent copies of ``name``'s rows.

    Copies are identical rows, so an exact ``distinct`` over a projection that keeps the copy key removes them
    and nothing else; it plans as a hash aggregate with map-side partial de-duplication (a key-only
    ``dropDuplicates`` would carry ``first()`` of every other column and fall back to a sort aggregate).
    """
    keys = COPY_KEYS.get(name)
    if not keys:
        return df
    missing = set(keys) - set(df.columns)
    if missing:
        raise ValueError(f"de-duplicating {name} needs its copy key columns {sorted(missing)}")
    return df.distinct()


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).sale``.

    With ``history``, the folder that earlier runs committed their snapshots to, each table is read as the last of them left it.
    ``clean(name, *columns)`` returns the table without resent copies.
    """

    def __init__(self, spark: SparkSession, folder: str, history: str | None = None):
        self.spark = spark
        self.folder = folder
        self.history = history

    def layers(self, name: str) -> list[Layer]:
        """What makes up the table now; rows that a run changes are written on top of it."""
        return self.written(name) or [Layer(table_path(self.folder, name))]

    def written(self, name: str) -> list[Layer]:
        """What earlier runs made of the table; nothing if none changed it."""
        return (latest_layers(self.spark, self.history, name) or []) if self.history else []

    def raw(self, name: str) -> DataFrame:
        return read_layers(self.spark, self.layers(name))

    def clean(self, name: str, *columns: str) -> DataFrame:
        """The table without resent copies, projected first to ``columns`` plus the copy key (all columns
        when none are given), so the de-duplicating shuffle carries only what the job reads."""
        df = self.raw(name)
        if columns:
            keep = list(dict.fromkeys([*COPY_KEYS.get(name, []), *columns]))
            df = df.select(*keep)
        return distinct_rows(df, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.raw(name)


def scan_table(spark: SparkSession, source: str, schema=None, jdbc: dict | None = None,
               partitioning: dict | None = None) -> DataFrame:
    """Typed scan of one table.

    ``source`` is a Parquet path, or with ``jdbc`` (``url`` plus connection properties) a database table.
    ``partitioning`` (``column``, ``lowerBound``, ``upperBound``, ``numPartitions``) splits a JDBC read into
    parallel range queries.  With ``schema``, the declared columns are selected and cast to their types, so a
    loosely typed source (flags as '0'/'1', numbers as text) arrives typed; a value that does not convert is
    null rather than a failed run.
    """
    if jdbc:
        props = {k: str(v) for k, v in jdbc.items() if k != "url"}
        reader = spark.read.format("jdbc").option("url", jdbc["url"]).option("dbtable", source).options(**props)
        if partitioning:
            reader = reader.options(**{k: str(v) for k, v in partitioning.items()})
        df = reader.load()
    else:
        df = spark.read.parquet(source)
    if schema is None:
        return df
    from pyspark.sql import functions as F
    from pyspark.sql.types import BooleanType
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType) and dict(df.dtypes).get(field.name) == "string":
            c = F.when(F.trim(c) == "1", F.lit(True)).when(F.trim(c) == "0", F.lit(False))
        cols.append(F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})").alias(field.name)
                    if not isinstance(field.dataType, BooleanType) else c.cast("boolean").alias(field.name))
    return df.select(*cols)
