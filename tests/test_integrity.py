"""Integrity rules against reference SQL, plus properties of inserts and deletes."""

from __future__ import annotations

import os

import pytest
from comanda.plans import jobs
from tests.conftest import assert_same_rows, duck_rows


def test_append_with_ids_properties(spark, sf001):
    out = jobs.append_with_ids(spark, sf001)
    m = duck_rows("SELECT max(id) FROM (SELECT id FROM food_orders UNION ALL "
                  "SELECT id FROM order_updates)", sf001)[0][0]
    n = duck_rows("SELECT count(*) FROM order_updates WHERE id IS NULL", sf001)[0][0]
    rows = out.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(m + 1, m + n + 1))
    times = [r.changed_at for r in rows]
    assert times == sorted(times)
    # Same rows as the batch apart from the id.
    batch = duck_rows("SELECT user_id, restaurant_id, product_id, total_price, order_status, "
                      "pick_in_site, order_date, changed_at FROM order_updates WHERE id IS NULL",
                      sf001)
    assert_same_rows(out.drop("id"), batch)
