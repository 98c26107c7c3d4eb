"""Jobs give the same result however their input is stored, and survive odd input."""

from __future__ import annotations

import datetime
import os
import types

import pytest
from pyspark.sql import functions as F

from comanda.operators import forecast, star
from comanda.plans import jobs, workspace
from comanda.sources import staging


@pytest.mark.parametrize("job", [jobs.incremental_order_merge, jobs.streaming_order_upsert,
                                 jobs.streaming_sales_by_month])
def test_change_feed_as_file_and_as_folder(spark, sf0001, scratch_dir, job):
    for name in ("restaurants", "products", "food_orders"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    feed = spark.read.parquet(f"{sf0001}/order_updates.parquet")
    feed.repartition(3).write.parquet(f"{scratch_dir}/order_updates.parquet")
    rows = [sorted(map(tuple, job(spark, d).collect()), key=repr) for d in (sf0001, scratch_dir)]
    assert rows[0] == rows[1]


def test_repeats_are_removed_alike_at_every_size(spark):
    def shape(partitions):
        orders = spark.range(0, 1000, numPartitions=partitions).select(
            "id", F.lit("u").alias("user_id"), F.lit(1).alias("restaurant_id"), F.lit(1).alias("product_id"),
            F.lit("5.00").alias("total_price"), F.lit("2024-01-01").alias("order_date"))
        plan = star.order_facts(orders)._jdf.queryExecution().optimizedPlan()
        return [line.split()[-1 if not line.split() else 0] for line in plan.toString().splitlines() if line]

    assert shape(1) == shape(100)


def test_absent_columns_to_cast_count_as_null(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet").drop("total_price")
    assert star.order_facts(orders, skip_missing=True).count() == 0
    assert star.product_dimension(spark.read.parquet(f"{sf0001}/products.parquet").drop("price")).count() == 0


def test_staged_table_is_split_and_reads_back(spark, scratch_dir):
    rows = spark.range(0, 1000, numPartitions=1).select(F.col("id").cast("string"), F.lit("a\nb").alias("v"))
    staging.stage_table(rows, f"{scratch_dir}/t", rows_per_file=100)
    assert len([f for f in os.listdir(f"{scratch_dir}/t") if f.endswith(".csv")]) == 10
    assert sorted(staging.read_staged(spark, f"{scratch_dir}/t").collect()) == sorted(rows.collect())


def test_stray_future_order_leaves_forecasts_alone(spark):
    sales = [(r, datetime.date(2024, m, 1), 10.0 * r) for r in range(1, 41) for m in range(1, 13)]
    schema = "restaurante_id long, fecha date, total double"
    plain = spark.createDataFrame(sales, schema)
    stray = spark.createDataFrame([*sales, (1, datetime.date(2205, 1, 1), 5.0)], schema)
    rows = [sorted(map(tuple, forecast.forecast_monthly_sales(f, None).collect())) for f in (plain, stray)]
    assert rows[0] == rows[1]


def test_cluster_without_shared_folder_is_refused():
    context = types.SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = types.SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(session)
