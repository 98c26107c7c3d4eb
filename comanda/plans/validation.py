"""Validate the operational tables and split each into quarantine and clean rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import integrity
from comanda.sources import files


@dataclass
class ValidationResult:
    violations: DataFrame             # (table_name, rule, column_name, id)
    clean: dict[str, DataFrame]       # rows passing every rule, per table
    quarantine: dict[str, DataFrame]  # failing rows with failed_rules, per table


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if files.exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def validate_and_quarantine(tables: dict[str, DataFrame], out_dir: str,
                            dedupe_first: bool = False) -> ValidationResult:
    """Check every declared rule in one pass per table and store the split.

    Each table is written once, partitioned by outcome:
    ``<out_dir>/<table>/outcome=quarantine`` holds failing rows with the array
    of (rule, column_name) pairs they fail (``failed_rules``), and
    ``<out_dir>/<table>/outcome=clean`` the rows passing every rule. Earlier
    output is replaced. The violation list is read from the quarantined rows,
    so the rules run once. With ``dedupe_first``, exact repeated rows are removed
    once per table, into ``<out_dir>/distinct``, and every rule reads that copy.
    """
    spark = next(iter(tables.values())).sparkSession
    prepared = integrity.prepare(tables, dedupe_first)

    def store(name: str) -> DataFrame:
        path = f"{out_dir}/distinct/{name}"
        prepared[name].write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    if dedupe_first:
        with ThreadPoolExecutor(max_workers=len(prepared)) as pool:
            prepared = dict(zip(prepared, pool.map(store, list(prepared))))

    def check(name: str) -> tuple[DataFrame, DataFrame]:
        path = f"{out_dir}/{name}"
        flagged = integrity.flag_table(name, prepared)
        checked = (flagged.withColumnRenamed("_failures", "failed_rules")
                   .withColumn("outcome", F.when(F.size("failed_rules") > 0,
                                                 F.lit("quarantine")).otherwise(F.lit("clean"))))
        checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
        schema = checked.drop("outcome").schema
        return (_read_or_empty(spark, f"{path}/outcome=quarantine", schema),
                _read_or_empty(spark, f"{path}/outcome=clean", schema).drop("failed_rules"))

    # The tables are independent: their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=len(prepared)) as pool:
        results = dict(zip(prepared, pool.map(check, list(prepared))))
    quarantine = {n: r[0] for n, r in results.items()}
    clean = {n: r[1] for n, r in results.items()}
    parts = [quarantine[name]
             .select(F.lit(name).alias("table_name"), "id", F.explode("failed_rules").alias("f"))
             .select("table_name", F.col("f.rule").alias("rule"),
                     F.col("f.column_name").alias("column_name"), "id")
             for name in prepared]
    violations = reduce(lambda a, b: a.unionByName(b), parts).distinct()
    return ValidationResult(violations, clean, quarantine)
