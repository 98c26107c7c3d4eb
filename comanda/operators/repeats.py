"""Removing repeated rows from large tables in which repeats are rare.

``distinct()`` first looks for repeats within each input split. Where nearly all
rows differ, that finds none and only keeps every row of the split in memory, however
large the split. So equal rows are brought together first, and each task
holds no more than its share of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def without_repeats(df: DataFrame, *together: str) -> DataFrame:
    """``df`` with exact repeated rows once.

    ``together`` names columns whose equal values should end up in one task, for a
    grouping that follows; by default all columns.
    """
    return df.repartition(*(together or df.columns)).distinct()
