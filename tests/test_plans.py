"""Physical plans: JVM-side only, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from comanda.plans import jobs

LAZY_JOBS = [
    jobs.sales_by_month, jobs.monthly_growth, jobs.sales_by_product, jobs.sales_by_restaurant,
    jobs.user_frequency, jobs.top_users, jobs.daily_sales, jobs.daily_sales_by_instant,
    jobs.peak_hours, jobs.restaurant_monthly_growth, jobs.approx_distinct_users_by_month,
    jobs.report_reconciliation, jobs.clean_orders_job, jobs.dim_time_date, jobs.dim_product,
    jobs.dim_restaurant, jobs.null_violations, jobs.duplicate_keys, jobs.orphan_rows,
    jobs.domain_violations, jobs.size_violations, jobs.latest_order_versions,
    jobs.assign_products, jobs.forecast_monthly_sales,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sales_by_month(spark, sf0001))
    scans = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "order_date" in s]
    assert scans
    for s in scans:
        assert "order_status" not in s and "pick_in_site" not in s


def test_dimension_reports_aggregate_before_joining(spark, sf0001):
    df = jobs.sales_by_restaurant(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The join's fact side is an aggregate by restaurant id, not the order rows.
    join_at = plan.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate [restaurante_id" in plan[join_at:]


def test_single_partition_exchange_only_over_aggregates(spark, sf0001):
    plan = _plan(jobs.monthly_growth(spark, sf0001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "Aggregate" in below, below
