"""Reading the operational extract: one Parquet table per operational table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one extracted table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_operational(spark: SparkSession, source_dir: str,
                     names: list[str] | None = None) -> dict[str, DataFrame]:
    """The five operational tables (or a subset), lazily."""
    return {n: read_table(spark, source_dir, n) for n in (names or schemas.LOAD_ORDER)}


def read_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_updates")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, the way a staged dump is read.

    Booleans become ``t``/``f`` as the relational store's CSV export writes them;
    timestamps read ``yyyy-MM-dd HH:mm:ss`` with a fraction only when non-zero.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "boolean":
            c = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        cols.append(c.cast("string").alias(f.name))
    return df.select(cols)
