"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Rows (node, component) for all nodes of ``links`` (a, b); a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest neighbour, which turns every
    component into a star in a number of rounds that grows with the logarithm of its size.  Rounds are written below
    ``folder``, so that a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def hang(df: DataFrame, larger: bool) -> DataFrame:
        """For each node, link the neighbours on one side of it to its smallest neighbour (or to itself)."""
        near = df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else df
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = near.join(least, "a")
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else \
            hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, before, turn = stored(down, "0"), None, 0
    while True:
        mark = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before:
            break
        before, turn = mark, turn + 1
        state = stored(hang(hang(state, larger=True), larger=False), str(turn))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
