"""Behaviour reports against reference SQL and small worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comanda.operators import activity
from comanda.plans import jobs
from tests.conftest import assert_same_rows, duck_rows

ORDERS = ("id long, user_id string, restaurant_id long, product_id long, total_price string, "
          "order_status string, pick_in_site boolean, order_date string")


@pytest.mark.parametrize("job,sql", [
    (jobs.restaurant_order_status_mix, activity.ORDER_STATUS_MIX_SQL),
    (jobs.reservation_vs_order_activity, activity.RESERVATIONS_AND_ORDERS_SQL),
    (jobs.customer_retention_by_cohort, activity.CUSTOMER_RETENTION_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sql, sf001))


def _orders(spark):
    def order(i, user, status, date):
        return i, user, 7, 1, "60.00", status, True, date
    return spark.createDataFrame([
        order(1, "a", "listo", "2025-01-31 10:00:00"), order(1, "a", "listo", "2025-01-31 10:00:00"),
        order(2, "a", None, " 2025-01-31"), order(3, "b", "Listo", "2025-01-02 09:00:00"),
        order(4, "b", "listo", "2025-03-01 00:00:00"), order(5, "b", "listo", "2025-02-30 12:00:00"),
    ], ORDERS)


def test_status_mix_keeps_spelling_and_null_and_counts_repeats_once(spark):
    got = {(r.mes, r.order_status): (r.num_pedidos, round(r.proporcion, 3))
           for r in activity.order_status_mix(_orders(spark)).collect()}
    assert got == {(1, "listo"): (1, 0.333), (1, None): (1, 0.333), (1, "Listo"): (1, 0.333),
                   (3, "listo"): (1, 1.0)}


def test_days_with_only_reservations_or_only_orders_stay(spark):
    reservations = spark.createDataFrame(
        [(7, dt.datetime(2025, 1, 31, 20)), (7, dt.datetime(2025, 1, 30, 20)), (7, None)],
        "restaurant_id long, reservation_time timestamp_ntz")
    got = activity.reservations_and_orders(reservations, _orders(spark)).collect()
    assert {(str(r.fecha), r.num_reservas, r.num_pedidos) for r in got} == {
        ("2025-01-30", 1, 0), ("2025-01-31", 1, 2), ("2025-01-02", 0, 1), ("2025-03-01", 0, 1)}


def test_appended_orders_join_the_stored_history(spark, sf0001):
    new = jobs.append_with_ids(spark, sf0001)
    history = spark.read.parquet(new.inputFiles()[0].rsplit("/", 1)[0])
    known = spark.read.parquet(f"{sf0001}/food_orders.parquet").count()
    changes = spark.read.parquet(f"{sf0001}/order_updates.parquet")
    assert history.count() == known + changes.count()
    assert new.count() == changes.where(F.col("id").isNull()).count()
