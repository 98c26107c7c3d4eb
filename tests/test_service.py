"""Search index, service levels, order history and audience: reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from comanda.operators import audience, cube, past, service, versions
from comanda.plans import jobs, search_sync
from comanda.plans.search_sync import SearchIndex, search_documents
from tests.conftest import assert_same_rows, duck_rows

ORDERS = ("id long, user_id string, restaurant_id long, product_id long, total_price string, "
          "order_status string, pick_in_site boolean, order_date string")


@pytest.mark.parametrize("job,sql", [
    (jobs.catalog_search_sync, search_sync.SEARCH_DOCUMENTS_SQL),
    (jobs.table_occupancy_by_day, service.TABLE_OCCUPANCY_SQL),
    (jobs.delivery_times_by_restaurant, service.DELIVERY_TIMES_SQL),
    (jobs.sales_cube, cube.SALES_CUBE_SQL),
    (jobs.sales_as_known, past.SALES_AS_KNOWN_SQL),
    (jobs.order_status_steps, past.STATUS_STEPS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sql, sf001))


def _catalog(spark, products):
    menus = spark.createDataFrame([(1, 5, "Cena")], "id long, restaurant_id long, name string")
    restaurants = spark.createDataFrame([(5, "Luz", False)], "id long, name string, is_available boolean")
    return search_documents(spark.createDataFrame(products, "id long, menu_id long, name string, price string"),
                            menus, restaurants)


def test_search_index_gets_only_what_changed(spark, scratch_dir):
    index = SearchIndex(spark, scratch_dir)
    first = _catalog(spark, [(1, 1, "Sopa", "10"), (2, 9, "Pan", "2.005"), (3, 1, "Te", "1"), (3, 1, "Te", "2"),
                             (4, 1, None, "1"), (5, 1, "Flan", "abc")])
    assert index.sync(first) == 0
    assert {(r.producto_id, str(r.price), r.restaurante_id) for r in index.published(0, first.schema).collect()} == {
        (1, "10.00", 5), (2, "2.01", None)}
    assert index.sync(first) is None and index.versions() == [0]

    second = _catalog(spark, [(1, 1, "Sopa", "10"), (3, 1, "Te", "2"), (5, 1, None, "3")])
    # A run that stops before its commit record leaves files, but no version.
    second.write.json(f"{scratch_dir}/runs/version=000000000001-stopped/upserts")
    second.write.json(f"{scratch_dir}/commits/version=000000000001/_temporary/0")
    assert index.versions() == [0]
    assert index.sync(second) == 1
    assert [r.producto_id for r in index.published(1, second.schema).collect()] == [3]
    assert [r.producto_id for r in index.removed(1).collect()] == [2]
    assert index.sync(second) is None
    assert index.sync(second.limit(0)) == 2 and index.removed(2).count() == 2


def test_occupancy_equals_brute_force_across_midnight_and_for_a_busy_restaurant(spark):
    rng = random.Random(1)
    start = dt.datetime(2025, 3, 29, 20)
    rows = [(1 if rng.random() < 0.9 else 2, start + dt.timedelta(minutes=rng.randrange(60 * 60)),
             rng.choice(["confirmada", "confirmada", "Confirmada", None])) for _ in range(600)] + [(1, None, "confirmada")]
    reservations = spark.createDataFrame(rows, "restaurant_id long, reservation_time timestamp_ntz, status string")
    tables = spark.createDataFrame([(1, 30)], "id long, table_quantity int")
    for stay in (120, 26 * 60):
        counted = [(r, t) for r, t, s in rows if s == "confirmada" and t]
        expected = {}
        for r, t in counted:
            held = sum(q == r and s <= t < s + dt.timedelta(minutes=stay) for q, s in counted)
            n, most = expected.get((r, t.date()), (0, 0))
            expected[r, t.date()] = n + 1, max(most, held)
        got = service.table_occupancy(reservations, tables, stay).collect()
        assert {(r.restaurante_id, r.fecha): (r.num_reservas, r.mesas_ocupadas) for r in got} == expected
        assert all(r.sobrecupo == (r.mesas_ocupadas > 30 if r.restaurante_id == 1 else None) for r in got)


def test_percentiles_equal_sorted_lists(spark):
    rng = random.Random(2)
    values = {k: [rng.choice([rng.randrange(300), rng.randrange(10 ** 6), 7]) for _ in range(n)]
              for k, n in (("a", 1), ("b", 2), ("c", 10), ("d", 999))}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    got = service.exact_percentiles(rows, ["k"], "v", {"low": 0.5, "high": 0.9}, width=50).collect()
    assert {r.k: (r.n, r.low, r.high) for r in got} == {
        k: (len(vs), sorted(vs)[-(-len(vs) // 2) - 1], sorted(vs)[-(-len(vs) * 9 // 10) - 1])
        for k, vs in values.items()}


def test_known_sales_equal_a_replay_of_the_changes(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet")
    changes = spark.read.parquet(f"{sf0001}/order_updates.parquet")
    days = [dt.date(2024, 5, 3), dt.date(2025, 2, 14), dt.date(2026, 2, 1)]
    got = past.sales_as_known(past.order_periods(orders, changes), days)
    for day in days:
        midnight = F.lit(day).cast("timestamp_ntz")
        now = versions.latest_order_versions(orders, changes.where(F.col("changed_at") < midnight))
        replay = now.where((F.col("order_date") < midnight) & F.col("user_id").isNotNull()
                           & F.col("total_price").isNotNull()).groupBy(
            F.year("order_date"), F.month("order_date")).agg(
            F.sum("total_price").cast("double"), F.count("*"))
        assert_same_rows(got.where(F.col("fecha_corte") == F.lit(day)).drop("fecha_corte"),
                         [tuple(r) for r in replay.collect()])


def test_steps_go_back_repeat_and_start_without_a_status(spark):
    def row(status, minute=None):
        base = (1, "u", 7, 1, "60.00", status, True, "2025-01-31 10:00:00")
        return base if minute is None else (*base, dt.datetime(2025, 1, 31, 11, minute))

    orders = spark.createDataFrame([row(None), row(None)], ORDERS)
    feed = [row("listo", 3), row("pendiente", 1), row("listo", 3), row("pendiente", 4), row("listo", 5)]
    got = past.status_steps(orders, spark.createDataFrame(feed, ORDERS + ", changed_at timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {
        (7, None, "pendiente", 1), (7, "pendiente", "listo", 2), (7, "listo", "pendiente", 1)}


def test_user_estimates_are_close_for_any_range(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("user"), F.pmod(F.xxhash64("id"), F.lit(20_000))).alias("user_id"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 90).cast("int")).alias("fecha"))
    stored = audience.daily_users(rows)
    for first, last in (("2025-01-01", "2025-03-31"), ("2025-01-10", "2025-02-20"), ("2025-02-02", "2025-02-02")):
        exact = rows.where(F.col("fecha").between(first, last)).select("user_id").distinct().count()
        found = audience.users_between(stored, dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        assert abs(found - exact) < 0.05 * exact
    assert audience.users_between(stored, dt.date(2020, 1, 1), dt.date(2020, 1, 2)) == 0
    month = audience.active_users(stored).where("fecha = '2025-02-15'").first()
    exact = rows.where("fecha between '2025-01-17' and '2025-02-15'").select("user_id").distinct().count()
    assert abs(month.usuarios_30d - exact) < 0.05 * exact and month.usuarios_1d <= month.usuarios_7d
