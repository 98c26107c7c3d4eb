"""Order sessions: reference SQL, files out of order, restarts; stray dates in the forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators import forecast, star
from comanda.plans import jobs
from comanda.streaming import sessions
from tests.conftest import assert_same_rows, duck_rows


def test_sessions_match_reference_sql(spark, sf001):
    assert_same_rows(jobs.streaming_order_sessions(spark, sf001), duck_rows(sessions.ORDER_SESSIONS_SQL, sf001))


def test_late_files_join_sessions_and_restarts_repeat_nothing(spark, scratch_dir):
    def order(i, minute, day="2025-03-30 23"):
        return i, "ana", 7, 1, "10.00", "listo", True, f"{day}:{minute:02d}:00"

    def arrive(*orders):
        spark.createDataFrame(orders, "id long, user_id string, restaurant_id long, product_id long, total_price string, "
                              "order_status string, pick_in_site boolean, order_date string"
                              ).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def found():
        stream = sessions.order_stream(spark, f"{scratch_dir}/in")
        rows = sessions.order_sessions(sessions.collect_orders(stream, f"{scratch_dir}/state")).orderBy("inicio")
        return [(r.inicio.strftime("%d %H:%M"), r.fin.strftime("%d %H:%M"), r.num_pedidos, r.total_gastado)
                for r in rows.collect()]

    arrive(order(1, 0), order(1, 0), order(2, 50), order(3, 10, "2025-03-31 00"), order(4, 0, "2025-03-31 09"))
    apart = [("30 23:00", "30 23:00", 1, 10.0), ("30 23:50", "31 00:10", 2, 20.0), ("31 09:00", "31 09:00", 1, 10.0)]
    assert found() == apart
    assert found() == apart
    arrive(order(5, 25), order(2, 50))
    assert found() == [("30 23:00", "31 00:10", 4, 40.0), ("31 09:00", "31 09:00", 1, 10.0)]


def test_sessions_of_odd_orders_take_two_shuffles(spark):
    # Made-up orders. ana: two at one moment, one repeated, a refund after exactly 30 minutes, one a second too late.
    # eva orders every 20 minutes for two days. The rest lack a user, a time of day, an amount or a restaurant.
    start = dt.datetime(2025, 1, 1)
    rows = [(1, "ana", 7, "5.00", "2025-01-01 12:00:00"), (2, "ana", 8, "0.10", "2025-01-01 12:00:00"),
            (2, "ana", 8, "0.10", "2025-01-01 12:00:00"), (3, "ana", 7, "-5.00", "2025-01-01 12:30:00"),
            (4, "ana", 7, "1.00", "2025-01-01 13:00:01"), (5, None, 7, "1.00", "2025-01-01 12:00:00"),
            (6, "ana", 7, "1.00", "2025-01-01"), (7, "ana", 7, "much", "2025-01-01 12:10:00"),
            (8, "ana", None, "1.00", "2025-01-01 12:50:00"), (9, "", 7, "2.00", "2025-01-01 12:00:00")]
    rows += [(100 + i, "eva", 7, "0.10", str(start + dt.timedelta(minutes=20 * i))) for i in range(144)]
    orders = spark.createDataFrame([(i, user, place, 1, price, "listo", True, date) for i, user, place, price, date in rows],
                                   schemas.OPERATIONAL["food_orders"])
    found = sessions.order_sessions(sessions.timed_orders(orders))
    assert sorted((r.user_id, str(r.inicio), str(r.fin), r.num_pedidos, r.total_gastado) for r in found.collect()) == [
        ("", "2025-01-01 12:00:00", "2025-01-01 12:00:00", 1, 2.0),
        ("ana", "2025-01-01 12:00:00", "2025-01-01 12:30:00", 3, 0.1),
        ("ana", "2025-01-01 13:00:01", "2025-01-01 13:00:01", 1, 1.0),
        ("eva", "2025-01-01 00:00:00", "2025-01-02 23:40:00", 144, 14.4)]
    assert sessions.order_sessions(sessions.timed_orders(orders.limit(0))).count() == 0
    plan = sessions.order_sessions(sessions.timed_orders(orders))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_one_early_order_changes_no_forecast(spark, sf0001):
    fact = star.order_facts(spark.read.parquet(f"{sf0001}/food_orders.parquet"), "date")
    stray = fact.limit(1).withColumn("fecha", F.lit(dt.date(1025, 1, 1)))

    def values(rows):
        return {(r.restaurante_id, r.horizonte): r.ventas_previstas
                for r in forecast.forecast_monthly_sales(rows).collect()}

    assert values(fact.unionByName(stray)) == values(fact)
