"""Removing repeats from tables in which nearly all rows differ."""

from __future__ import annotations

import pytest
from comanda.operators.repeats import without_repeats


def test_equal_rows_count_once(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (1, None), (None, None), (2, "a")]
    df = spark.createDataFrame(rows, "id long, name string")
    for together in ((), ("id",)):
        got = [tuple(r) for r in without_repeats(df, *together).collect()]
        assert len(got) == 4 and set(got) == set(rows)
