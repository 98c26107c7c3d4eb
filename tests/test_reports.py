"""Reports against their reference SQL (run in DuckDB over the same tables)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comanda.operators import cleaning, reports, star
from comanda.plans import jobs
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.sales_by_month, reports.SALES_BY_MONTH_SQL),
    (jobs.monthly_growth, reports.MONTHLY_GROWTH_SQL),
    (jobs.sales_by_product, reports.SALES_BY_PRODUCT_SQL),
    (jobs.sales_by_restaurant, reports.SALES_BY_RESTAURANT_SQL),
    (jobs.user_frequency, reports.USER_FREQUENCY_SQL),
    (jobs.top_users, reports.TOP_USERS_SQL),
    (jobs.daily_sales, reports.DAILY_SALES_SQL),
    (jobs.daily_sales_by_instant, reports.DAILY_SALES_BY_INSTANT_SQL),
    (jobs.peak_hours, reports.PEAK_HOURS_SQL),
    (jobs.restaurant_monthly_growth, reports.RESTAURANT_MONTHLY_GROWTH_SQL),
    (jobs.report_reconciliation, reports.REPORT_RECONCILIATION_SQL),
    (jobs.clean_orders_job, cleaning.CLEAN_ORDERS_SQL),
    (jobs.dim_time_date, star.DIM_TIME_DATE_SQL),
    (jobs.dim_time_timestamp, star.DIM_TIME_TIMESTAMP_SQL),
    (jobs.dim_product, star.DIM_PRODUCT_SQL),
    (jobs.dim_restaurant, star.DIM_RESTAURANT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sql, sf001))


def test_sorted_reports_are_in_report_order(spark, sf001):
    rows = jobs.sales_by_product(spark, sf001).collect()
    keys = [(-r.total_ventas, r.nombre) for r in rows]
    assert keys == sorted(keys)
    rows = jobs.peak_hours(spark, sf001).collect()
    assert [(-r.total_ventas, r.hora) for r in rows] == sorted((-r.total_ventas, r.hora) for r in rows)
    assert len(rows) <= 24
    rows = jobs.user_frequency(spark, sf001).limit(50).collect()
    keys = [(-r.pedidos_realizados, r.user_id) for r in rows]
    assert keys == sorted(keys)


def test_reports_add_up_on_odd_tables(spark):
    """Nulls, repeated rows and repeated keys never break the time-only reports."""
    import os

    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    rows = {r.report_name: r for r in jobs.report_reconciliation(spark, odd).collect()}
    for name in ("sales_by_month", "user_frequency", "daily_sales", "peak_hours"):
        assert rows[name].matches, name
    assert_same_rows(jobs.sales_by_month(spark, odd), duck_rows(reports.SALES_BY_MONTH_SQL, odd))
    assert_same_rows(jobs.sales_by_product(spark, odd),
                     duck_rows(reports.SALES_BY_PRODUCT_SQL, odd))


def test_reconciliation_flags_match(spark, sf001):
    rows = {r.report_name: r for r in jobs.report_reconciliation(spark, sf001).collect()}
    assert set(rows) == set(reports.RECONCILED_REPORTS)
    # Time-only reports never lose an order; dimension joins may.
    for name in ("sales_by_month", "user_frequency", "daily_sales", "peak_hours"):
        assert rows[name].matches, name


def test_approx_distinct_users_within_bound(spark, sf001):
    approx = {(r.anio, r.mes): r.usuarios
              for r in jobs.approx_distinct_users_by_month(spark, sf001).collect()}
    exact = {(a, m): n for a, m, n in duck_rows(
        "WITH " + star.FACT_CTE_SQL + """
        SELECT CAST(year(fecha) AS INTEGER), CAST(month(fecha) AS INTEGER), COUNT(DISTINCT user_id)
        FROM fact GROUP BY 1, 2""", sf001)}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_edge_fixture(spark):
    """Hand-built orders covering year ends, shared names, gaps and bad values."""
    orders = spark.createDataFrame([
        (1, "u1", 1, 1, "100.00", "listo", True, "2024-12-31 23:59:59"),
        (2, "u1", 2, 2, "50.00", "listo", True, "2025-01-05 08:00:00"),
        (3, "u2", 3, 3, "100.00", "listo", True, "2025-01-05 20:00:00"),
        (4, "u2", 1, 99, "0.00", "listo", True, "2025-03-01 08:30:00"),
        (5, "u3", 1, 1, "40.00", "listo", True, "2025-04-02 20:15:00"),
        (6, None, 1, 1, "70.00", "listo", True, "2025-05-01 10:00:00"),
        (7, "u3", 1, 1, "abc", "listo", True, "2025-04-02 20:15:00"),
        (8, "u3", 1, 1, "30.00", "listo", True, "not-a-date"),
        (8, "u3", 1, 1, "30.00", "listo", True, "not-a-date"),
        (9, "u3", 1, 1, " 10.005", None, None, " 2025-04-03 "),
        (9, "u3", 1, 1, " 10.005", None, None, " 2025-04-03 "),
    ], "id bigint, user_id string, restaurant_id bigint, product_id bigint, total_price string, "
       "order_status string, pick_in_site boolean, order_date string")
    products = spark.createDataFrame(
        [(1, 1, "Sopa", "10.00"), (2, 2, "Sopa", "12.00"), (3, 3, "Taco", "abc")],
        "id bigint, menu_id bigint, name string, price string")
    restaurants = spark.createDataFrame(
        [(1, "Norte", "A 1"), (2, "Norte", "B 2"), (3, "Sur", None)],
        "id bigint, name string, address string")
    s = star.build_star(orders, products, restaurants, grain="timestamp")
    fact = s["fact_pedidos"]
    assert sorted(r.pedido_id for r in fact.collect()) == [1, 2, 3, 4, 5, 9]
    assert float(fact.agg(F.sum("total")).first()[0]) == 300.01
    assert s["dim_tiempo"].count() == 7
    month = [tuple(r) for r in reports.sales_by_month(fact).collect()]
    assert month == [(2024, 12, 100.0, 1), (2025, 1, 150.0, 2), (2025, 3, 0.0, 1),
                     (2025, 4, 50.01, 2)]
    g = [r.crecimiento for r in reports.monthly_growth(fact).collect()]
    assert g[0] is None and g[1] == 0.5 and g[2] == -1.0 and g[3] is None
    assert [tuple(r) for r in reports.sales_by_product(fact, s["dim_producto"]).collect()] == \
        [("Sopa", 200.01, 4)]
    assert [tuple(r) for r in reports.sales_by_restaurant(fact, s["dim_restaurante"]).collect()] == \
        [("Norte", 200.01, 5)]
    hours = [tuple(r) for r in reports.peak_hours(fact).collect()]
    assert hours == [(20, 140.0, 2), (23, 100.0, 1), (8, 50.0, 2), (0, 10.01, 1)]
    date_fact = star.build_star(orders, products, restaurants, grain="date")["fact_pedidos"]
    with pytest.raises(ValueError):
        reports.peak_hours(date_fact)
    assert reports.daily_sales(date_fact).count() == 5


def test_row_level_joins_agree_with_reports(spark, sf0001):
    s = star.build_star(*[spark.read.parquet(f"{sf0001}/{n}.parquet")
                          for n in ("food_orders", "products", "restaurants")], grain="date")
    fact = s["fact_pedidos"]
    by_join = (star.with_product(fact, s["dim_producto"]).groupBy("nombre")
               .agg(F.sum("total").cast("double").alias("total_ventas"),
                    F.count("pedido_id").alias("num_pedidos")))
    assert sorted(map(tuple, by_join.collect())) == \
        sorted(map(tuple, reports.sales_by_product(fact, s["dim_producto"]).collect()))
    timed = star.with_time(fact, s["dim_tiempo"])
    assert timed.count() == fact.count()
    assert star.with_restaurant(fact, s["dim_restaurante"]).count() == sum(
        r.num_pedidos for r in reports.sales_by_restaurant(fact, s["dim_restaurante"]).collect())
    month = reports.chronological(reports.monthly_totals(fact), "anio", "mes").collect()
    assert [(r.anio, r.mes) for r in month] == sorted((r.anio, r.mes) for r in month)
