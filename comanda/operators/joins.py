"""Joins against sides that are usually small, with a checked size.

Looking up a few keys (duplicate ids, missing parents, deleted restaurants) in
a fact-sized table should not shuffle the fact: that would send every order of
the busiest restaurant to one task. Such a side is materialised once in the
shared checkpoint dir, counted, and broadcast only when its row count is
within the bound. Beyond it, an ordinary shuffle join runs, and adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.plans.workspace import checkpoint_root

# Largest side, in rows, that is broadcast to every task. Key-only sides of
# this size are a few tens of megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint dir and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows."""
    df = materialise(df)
    return F.broadcast(df) if df.count() <= max_rows else df
