"""Broadcast only what is proven small, and deal out what is not."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Reference tables (geography, aliases) hold a few hundred rows; anything far
# above this is joined by shuffle instead.
REFERENCE_ROW_LIMIT = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = REFERENCE_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Meant for stored reference tables and checkpointed summaries: the check
    reads at most ``max_rows + 1`` rows.  Adaptive execution would find out that
    a summary is small only after shuffling the table that it is joined to.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(df: DataFrame, rows_per_task: int = 500_000) -> int:
    """How many tasks to deal ``df`` to, so that what one holds in memory doesn't grow with the table.

    After ``repartition`` to so many by some keys, groupings by these keys, or by
    more columns, need no other shuffle.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
