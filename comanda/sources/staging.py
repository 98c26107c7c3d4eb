"""Staged CSV dumps of the operational tables, in the relational store's format.

The store's CSV export writes a header row, separates with commas, quotes a
field holding a comma, quote or newline and doubles its quotes, writes NULL as
an unquoted empty field and empty text as a quoted empty field, and booleans
as ``t``/``f``. Reading back takes names from the header and every value as
text. Spark's CSV defaults differ (they trim blanks on write and read a quoted
empty field as NULL), so the options below are spelled out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from comanda import schemas
from comanda.sources.tables import as_text

# A NULL marker that never occurs in the data: with it, an unquoted empty
# field still reads as NULL while a quoted empty field reads as empty text.
_UNUSED_NULL_MARKER = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _UNUSED_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# A file with line breaks inside values is read by one task, so files stay short.
ROWS_PER_FILE = 500_000


def stage_table(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one table as a CSV folder with header, replacing the last dump."""
    as_text(df).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**WRITE_OPTIONS).csv(path)


def stage_tables(tables: dict[str, DataFrame], staging_dir: str) -> dict[str, str]:
    """Write every table to ``<staging_dir>/<name>``; returns the paths.

    The tables are independent, so their writes run side by side; a failed
    write raises once the others have finished.
    """
    paths = {name: f"{staging_dir}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(lambda name: stage_table(tables[name], paths[name]), list(tables)))
    return paths


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged CSV folder: column names from the header, every value as
    text (no type inference), so a dump that lacks a column still reads."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_staged_tables(spark: SparkSession, staging_dir: str,
                       names: list[str] | None = None) -> dict[str, DataFrame]:
    """The staged operational tables, all values as text."""
    return {name: read_staged(spark, f"{staging_dir}/{name}")
            for name in names or schemas.LOAD_ORDER}


# Reference SQL (DuckDB dialect): restaurants as the staged dump reads back.
STAGED_RESTAURANTS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, name, address, owner_id,
       CASE WHEN is_available THEN 't' WHEN NOT is_available THEN 'f' END AS is_available,
       CAST(table_quantity AS VARCHAR) AS table_quantity
FROM restaurants
"""
