"""Segments, dishes bought together, recommendations and owner statements."""

from __future__ import annotations

import datetime as dt
import os
import random
from pathlib import Path

import pytest

from comanda.operators import statements

FACT = "pedido_id long, user_id string, restaurante_id long, producto_id long, fecha date, total decimal(10,2)"
DAY = dt.date(2025, 1, 1)


def test_owner_folders_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.createDataFrame([(f"o{i}", 2025, 1, i, 0) for i in range(60)],
                                 "owner_id string, anio int, mes int, ventas int, ajustes int")
    statements.issue(rows, f"{scratch_dir}/statements")
    files = list(Path(scratch_dir).glob("statements/owner=*/part-*.parquet"))
    assert len(files) == 60 and len({f.name.split("-")[1] for f in files}) > 1


def test_issued_statements_stay(spark, scratch_dir):
    folder = f"{scratch_dir}/statements"
    columns = "owner_id string, anio int, mes int, ventas int, ajustes int"
    first = [("01", 2025, 1, 5, 0), ("", 2025, 1, 7, 0)]
    statements.issue(spark.createDataFrame(first, columns), folder)
    later = [("01", 2025, 1, 6, 0), ("01", 2025, 2, 3, 1)]
    got = statements.issue(spark.createDataFrame(later, columns), folder).collect()
    assert sorted(map(tuple, got)) == sorted([*first, later[1]])
