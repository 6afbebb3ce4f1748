"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when its row count is known to be below this bound.  The catalog tops out at
# tens of thousands of items and the branch list at thousands, far below it; anything larger is left to a
# shuffled join that adaptive execution may still turn into a broadcast from measured sizes.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``; otherwise return it unchanged.

    The count is one cheap job over a narrow dimension.  Callers project the dimension to the columns the join
    needs before calling, so the broadcast stays small.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Partition ``df`` by ``keys`` into as many parts as the session's shuffles have.

    Adaptive execution merges the parts of other shuffles until there is about one per core, so a task's sorts and hash
    tables grow with the input.  These parts stay as they are.  For keys that no large share of the rows has in common.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
