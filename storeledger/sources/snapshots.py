"""Table snapshots: the sink of every job that changes tables.

Parquet tables cannot be updated in place, and several jobs change two or more tables together.  A job
therefore writes what changed under a new snapshot folder and, only after every table is written, records a
commit entry.  Readers take the latest committed snapshot, so a failed or half-written run is never used and
the previous snapshot stays current.

A table's version is a list of layers: rows that earlier runs wrote stay where they are, and a run only adds
its own.  ``Changes`` adds rows, or puts rows in place of those with the same keys; a plain DataFrame is a
whole new version.  Once a table has ``MOST_LAYERS`` layers, the next run writes it as a whole again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from itertools import groupby
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
MOST_LAYERS = 16
COMMIT = "snapshot string, job string, tables array<string>, layers map<string, array<struct<path:string, keys:array<string>>>>"


class Layer(NamedTuple):
    """One part of a table: its rows are added to the layers below, or with ``keys`` take the place of rows there."""

    path: str
    keys: tuple[str, ...] = ()


class Changes(NamedTuple):
    """What a run changes in the table that ``base`` makes up."""

    rows: DataFrame
    base: list[Layer]
    keys: tuple[str, ...] = ()


def apply_changes(target: DataFrame, changes: DataFrame, keys: list[str], deletes: DataFrame | None = None
                  ) -> DataFrame:
    """Next version of ``target``: rows whose key is in ``changes`` are replaced by the changed rows (new keys
    are inserted), keys in ``deletes`` are removed, all other rows are kept."""
    kept = target.join(changes.select(*keys), keys, "left_anti")
    if deletes is not None:
        kept = kept.join(deletes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def read_layers(spark: SparkSession, layers: list[Layer]) -> DataFrame:
    """The table that the layers make up, from the lowest to the highest."""
    table = None
    for keys, group in groupby(layers, key=lambda layer: layer.keys):
        if keys:
            for layer in group:
                table = apply_changes(table, spark.read.parquet(layer.path), list(keys))
        else:
            added = spark.read.parquet(*[layer.path for layer in group])
            table = added if table is None else table.unionByName(added)
    return table


def write_snapshot(tables: dict[str, DataFrame | Changes], root: str, job: str) -> str:
    """Write every table, or its changes, under a new snapshot folder of ``root``, then commit it; returns the snapshot id."""
    snap = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    spark, versions = None, {}
    for name, table in tables.items():
        rows, base, keys = table if isinstance(table, Changes) else (table, [], ())
        spark, path = rows.sparkSession, os.path.join(root, snap, name)
        rows.write.mode("errorifexists").parquet(path)
        versions[name] = [*base, Layer(path, tuple(keys))]
        if len(versions[name]) > MOST_LAYERS:
            read_layers(spark, versions[name]).write.mode("errorifexists").parquet(f"{path}-whole")
            versions[name] = [Layer(f"{path}-whole")]
    layers = {name: [(layer.path, list(layer.keys)) for layer in version] for name, version in versions.items()}
    commit = spark.createDataFrame([(snap, job, sorted(tables), layers)], COMMIT)
    commit.coalesce(1).write.mode("errorifexists").json(os.path.join(root, COMMITS, snap))
    return snap


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT).json(os.path.join(root, COMMITS, "*"))
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Id of the latest committed snapshot under ``root``, or None."""
    commits = _commits(spark, root)
    return commits.agg(F.max("snapshot")).first()[0] if commits is not None else None


def latest_layers(spark: SparkSession, root: str, table: str) -> list[Layer] | None:
    """What makes up ``table`` since the last committed snapshot that changed it, or None.  ``root`` may be a pattern such as
    ``runs/*`` over the folders of several runs; runs that did not change the table are passed over."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    found = commits.where(F.array_contains("tables", table)).agg(F.max_by(F.col("layers")[table], "snapshot")).first()[0]
    return [Layer(layer.path, tuple(layer["keys"])) for layer in found] if found else None


def latest_version(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """``table`` as the last committed snapshot that changed it left it, or None."""
    layers = latest_layers(spark, root, table)
    return read_layers(spark, layers) if layers else None


def read_snapshot_table(spark: SparkSession, root: str, snapshot: str, name: str) -> DataFrame:
    """Table ``name`` as ``snapshot`` left it."""
    found = _commits(spark, root).where(F.col("snapshot") == snapshot).select(F.col("layers")[name]).first()[0]
    return read_layers(spark, [Layer(layer.path, tuple(layer["keys"])) for layer in found])
