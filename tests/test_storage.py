"""CSV staging, catalog, warehouse builds, the refresh and database round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from comanda import schemas
from comanda.plans import jobs, refresh
from comanda.sources import catalog, staging
from tests.conftest import assert_same_rows, data_root, duck_rows


def test_staged_roundtrip_matches_sql(spark, sf001):
    assert_same_rows(jobs.staged_csv_roundtrip(spark, sf001),
                     duck_rows(staging.STAGED_RESTAURANTS_SQL, sf001))


def test_staged_roundtrip_on_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(jobs.staged_csv_roundtrip(spark, odd),
                     duck_rows(staging.STAGED_RESTAURANTS_SQL, odd))


def test_staging_keeps_every_value(spark, scratch_dir):
    # Made-up addresses exercising quoting, blanks, NULL versus empty text.
    rows = [(1, None, "", " lead", True), (2, 'a,"b"\nc', "trail ", "x\r\ny", None),
            (3, "ñandú é", '""', "\\N", False)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d boolean")
    staging.stage_table(df, f"{scratch_dir}/t")
    back = staging.read_staged(spark, f"{scratch_dir}/t")
    assert back.columns == ["id", "a", "b", "c", "d"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", None, "", " lead", "t"), ("2", 'a,"b"\nc', "trail ", "x\r\ny", None),
                   ("3", "ñandú é", '""', "\\N", "f")]


def test_validated_build(spark, sf001):
    fact = jobs.warehouse_build_validated(spark, sf001)
    rows = fact.collect()
    assert rows and all(None not in tuple(r) for r in rows)
    fact_ids = {r.pedido_id for r in rows}
    q = spark.read.parquet(*glob.glob(
        spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0].replace("file:", "")
        + "/comanda/warehouse-validated-*/validation/food_orders/outcome=quarantine"))
    q_ids = {r.id for r in q.select("id").distinct().collect()}
    all_ids = {r[0] for r in duck_rows("SELECT DISTINCT id FROM food_orders", sf001)}
    assert fact_ids | q_ids == all_ids
    assert not fact_ids & q_ids
    assert q.where(F.size("failed_rules") == 0).count() == 0


def test_create_warehouse_schema_is_idempotent(spark):
    first = {tuple(r) for r in jobs.create_warehouse_schema(spark, "unused").collect()}
    second = {tuple(r) for r in jobs.create_warehouse_schema(spark, "unused").collect()}
    expected = {(t, c, ty) for t, cols in schemas.DECLARED_STAR.items() for c, ty in cols}
    assert first == second == expected


def test_seed_rows_job(spark):
    out = {r.table_name: (r.row_count, r.max_id) for r in jobs.seed_rows(spark, "unused").collect()}
    assert out["orders"] == (3, 3) and out["products"] == (6, 6)


def test_single_file_export_keeps_report_order(spark, sf001, scratch_dir):
    report = jobs.sales_by_product(spark, sf001)
    catalog.export_report(report, f"{scratch_dir}/by_product", single_file=True)
    files = glob.glob(f"{scratch_dir}/by_product/*.csv")
    assert len(files) == 1
    import csv
    with open(files[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["nombre", "total_ventas", "num_pedidos"]
    assert [r[0] for r in rows[1:]] == [r.nombre for r in report.collect()]
