"""Checked broadcasts give the same rows as plain joins."""

from __future__ import annotations

from comanda.operators import joins


def test_checked_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(100)
    plan_small = spark.range(1000).join(joins.checked_broadcast(small, 50), "id")
    plan_big = spark.range(1000).join(joins.checked_broadcast(big, 50), "id")
    assert plan_small.count() == 10 and plan_big.count() == 100
    assert "broadcast" in plan_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plan_big._jdf.queryExecution().analyzed().toString().lower()
