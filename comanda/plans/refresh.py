"""The nightly refresh: extract, stage, create the warehouse, build, export.

One entry point runs the steps in order; an exception in any step stops the
refresh before the later steps run. Each step replaces the previous run's
output (staged folders, star tables, views, exports), so a rerun after a stop
starts over instead of appending to partial output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from comanda import schemas
from comanda.plans.warehouse import build_warehouse
from comanda.sources import catalog, jdbc
from comanda.sources.staging import read_staged_tables, stage_tables


def jdbc_extract(url: str, properties: dict | None = None, partitions: int = 8,
                 names: dict[str, str] | None = None) -> Callable[[SparkSession], dict[str, DataFrame]]:
    """An extract step reading the five tables from a relational database."""
    names = names or {n: n for n in schemas.LOAD_ORDER}

    def extract(spark: SparkSession) -> dict[str, DataFrame]:
        return {n: jdbc.extract_table(spark, url, names[n], num_partitions=partitions,
                                      properties=properties)
                for n in schemas.LOAD_ORDER}
    return extract


def refresh(spark: SparkSession, extract: Callable[[SparkSession], dict[str, DataFrame]],
            staging_dir: str, db: str, export_dir: str,
            db_location: str | None = None) -> DataFrame:
    """Full refresh at date grain; returns the stored fact table.

    1. full extract of the five operational tables (no filter, no cursor);
    2. stage each as CSV with header, replacing the last dump;
    3. create the warehouse database and star tables if absent;
    4. build the star from the staged files, define the views;
    5. export the five reports.
    """
    tables = extract(spark)
    stage_tables({n: tables[n] for n in schemas.LOAD_ORDER}, staging_dir)
    catalog.ensure_database(spark, db, db_location)
    catalog.ensure_star_tables(spark, db)
    staged = read_staged_tables(spark, staging_dir)
    return build_warehouse(spark, staged, db, export_dir, "date", db_location)
