"""Generated tables: shapes, ranges, repeatability on any partitioning, and integrity."""

from __future__ import annotations

import datetime as dt
import re
from comanda.plans import jobs
from tests.conftest import duck_rows


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_assign_products_properties(spark, sf001):
    out = jobs.assign_products(spark, sf001)
    n = duck_rows("SELECT count(DISTINCT id) FROM food_orders", sf001)[0][0]
    assert out.count() == n
    # A product of the order's restaurant whenever the restaurant has one.
    violations = duck_rows("""
        SELECT count(*) FROM (SELECT DISTINCT id, restaurant_id FROM food_orders) o
        WHERE EXISTS (SELECT 1 FROM products p JOIN menus m ON p.menu_id = m.id
                      WHERE m.restaurant_id = o.restaurant_id)""", sf001)[0][0]
    picked = out.toPandas()
    import duckdb
    con = duckdb.connect()
    con.register("picked", picked)
    con.execute(f"CREATE VIEW products AS SELECT * FROM '{sf001}/products.parquet'")
    con.execute(f"CREATE VIEW menus AS SELECT * FROM '{sf001}/menus.parquet'")
    ok = con.sql("""SELECT count(*) FROM picked o WHERE EXISTS (
        SELECT 1 FROM products p JOIN menus m ON p.menu_id = m.id
        WHERE m.restaurant_id = o.restaurant_id AND p.id = o.product_id)""").fetchall()[0][0]
    assert ok == violations
    again = jobs.assign_products(spark, sf001)
    assert _rows(out) == _rows(again)
