"""Order versions, the incremental merge and the streaming upsert."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators import reports, versions
from comanda.plans import incremental, jobs
from comanda.streaming.state import OrderState
from comanda.streaming.upsert import change_stream, run_until_caught_up, start_upsert
from tests.conftest import assert_same_rows, data_root, duck_rows


def test_latest_versions_match_sql(spark, sf001):
    assert_same_rows(jobs.latest_order_versions(spark, sf001),
                     duck_rows(versions.LATEST_ORDER_VERSIONS_SQL, sf001))


def test_latest_versions_on_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(jobs.latest_order_versions(spark, odd),
                     duck_rows(versions.LATEST_ORDER_VERSIONS_SQL, odd))


def test_incremental_merge_matches_sql(spark, sf001):
    fact = jobs.incremental_order_merge(spark, sf001)
    expected = duck_rows(versions.CURRENT_FACT_SQL, sf001)
    assert_same_rows(fact, expected)
    # The refreshed views read the merged fact.
    db = "restaurant_db_incremental"
    assert spark.table(f"{db}.fact_pedidos").count() == len(expected)
    monthly = spark.table(f"{db}.cubo_ventas_tiempo")
    assert_same_rows(monthly, duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf001))


def test_streaming_jobs_match_sql(spark, sf001):
    assert_same_rows(jobs.streaming_order_upsert(spark, sf001),
                     duck_rows(versions.CURRENT_FACT_SQL, sf001))
    assert_same_rows(jobs.streaming_sales_by_month(spark, sf001),
                     duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf001))


def _split_feed(src: str, folder: str, parts: int, reverse: bool) -> list[str]:
    """Write order_updates as several files, optionally newest first."""
    table = pq.read_table(f"{src}/order_updates.parquet")
    n = table.num_rows
    step = (n + parts - 1) // parts
    chunks = [table.slice(i, step) for i in range(0, n, step)]
    if reverse:
        chunks = chunks[::-1]
    names = []
    for i, chunk in enumerate(chunks):
        name = f"{folder}/changes-{i:03d}.parquet"
        pq.write_table(chunk, name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return names


@pytest.mark.parametrize("reverse", [False, True])
def test_stop_and_restart_gives_same_result(spark, sf0001, scratch_dir, reverse):
    feed = f"{scratch_dir}/feed"
    os.makedirs(feed)
    files = _split_feed(sf0001, feed, 5, reverse)
    hidden = f"{scratch_dir}/later"
    os.makedirs(hidden)
    for f in files[2:]:
        shutil.move(f, hidden)
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet")
    state = OrderState(spark, f"{scratch_dir}/state", buckets=4)
    state.initialise(orders)
    stream = change_stream(spark, feed, "*.parquet", max_files_per_trigger=1)
    run_until_caught_up(state, stream, f"{scratch_dir}/state/_checkpoint")
    first = state.latest_commit()["batch_id"]
    for f in sorted(os.listdir(hidden)):
        shutil.move(f"{hidden}/{f}", feed)
    # A restart with the same checkpoint resumes after the applied files only.
    run_until_caught_up(OrderState(spark, f"{scratch_dir}/state", buckets=4),
                        change_stream(spark, feed, "*.parquet", max_files_per_trigger=1),
                        f"{scratch_dir}/state/_checkpoint")
    assert state.latest_commit()["batch_id"] > first
    assert_same_rows(incremental.current_fact(state), duck_rows(versions.CURRENT_FACT_SQL, sf0001))
    assert_same_rows(state.monthly(), duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf0001))
    # Monthly table equals the monthly report over the stored fact.
    assert_same_rows(state.monthly(), [tuple(r) for r in
                                       reports.sales_by_month(incremental.current_fact(state)).collect()])
    # Changes without an id were set aside.
    n_null = duck_rows("SELECT count(*) FROM order_updates WHERE id IS NULL", sf0001)[0][0]
    assert state.unassigned().count() == n_null


def test_replayed_batch_is_skipped(spark, sf0001, scratch_dir):
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet")
    changes = spark.read.parquet(f"{sf0001}/order_updates.parquet")
    state = OrderState(spark, f"{scratch_dir}/s", buckets=3)
    state.initialise(orders)
    state.apply(changes, 0)
    once = sorted(map(tuple, state.monthly().collect()))
    state.apply(changes, 0)       # replay after a restart: skipped
    state.apply(changes, 1)       # the same changes again: no effect
    assert sorted(map(tuple, state.monthly().collect())) == once
    assert_same_rows(state.monthly(), duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf0001))


def test_continuous_query_starts_and_stops(spark, sf0001, scratch_dir):
    state = OrderState(spark, f"{scratch_dir}/c", buckets=2)
    state.initialise(spark.read.parquet(f"{sf0001}/food_orders.parquet"))
    q = start_upsert(state, change_stream(spark, sf0001, "order_updates.parquet"),
                     f"{scratch_dir}/c/_checkpoint", available_now=False, processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    assert_same_rows(state.monthly(), duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf0001))


def test_latest_commit_across_blocks(spark, sf0001, scratch_dir):
    state = OrderState(spark, f"{scratch_dir}/blocks", buckets=2)
    state.COMMITS_PER_BLOCK = 2
    state.initialise(spark.read.parquet(f"{sf0001}/food_orders.parquet"))
    changes = spark.read.parquet(f"{sf0001}/order_updates.parquet")
    for batch in range(3):
        state.apply(changes, batch)
    c = state.latest_commit()
    assert (c["version"], c["batch_id"]) == (3, 2)
    assert_same_rows(state.monthly(), duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf0001))


def test_state_from_large_input_with_many_copies(spark, sf0001, scratch_dir):
    """Many copies of orders, spread over many partitions, count once."""
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet")
    copies = orders.unionByName(orders).unionByName(orders.where("id % 2 = 0")).repartition(
        3 * spark.sparkContext.defaultParallelism)
    state = OrderState(spark, f"{scratch_dir}/copies", buckets=4)
    state.initialise(copies)
    state.apply(spark.read.parquet(f"{sf0001}/order_updates.parquet"), 0)
    assert_same_rows(state.monthly(), duck_rows(versions.CURRENT_MONTHLY_SALES_SQL, sf0001))
    assert_same_rows(incremental.current_fact(state), duck_rows(versions.CURRENT_FACT_SQL, sf0001))


def test_lost_checkpoint_loses_no_change(spark, sf0001, scratch_dir):
    feed = f"{scratch_dir}/lost/feed"
    os.makedirs(feed)
    files = _split_feed(sf0001, feed, 2, reverse=False)
    later = f"{scratch_dir}/lost/later.parquet"
    shutil.move(files[1], later)
    state = OrderState(spark, f"{scratch_dir}/lost/state", buckets=2)
    state.initialise(spark.read.parquet(f"{sf0001}/food_orders.parquet"))
    run_until_caught_up(state, change_stream(spark, feed), f"{scratch_dir}/lost/checkpoint-1")
    shutil.move(later, files[1])
    run_until_caught_up(state, change_stream(spark, feed), f"{scratch_dir}/lost/checkpoint-2")
    assert_same_rows(incremental.current_fact(state), duck_rows(versions.CURRENT_FACT_SQL, sf0001))


def test_hand_worked_change_feed(spark, scratch_dir):
    """A late change, a repeat, a change without an id, and a last version without a user."""
    source = f"{scratch_dir}/by-hand"
    at = dt.datetime
    orders = [(i, "user001", 1, 1, "50.00", "pendiente", True, "2024-01-31 10:00:00") for i in (1, 2, 3)]
    new = (4, "user002", 1, 1, "70.00", "listo", True, "2024-02-01 09:00:00", at(2024, 2, 1))
    changes = [
        (1, "user001", 1, 1, "60.00", "entregado", True, "2024-01-31 10:00:00", at(2024, 2, 3)),
        (1, "user001", 1, 1, "55.00", "listo", True, "2024-01-31 10:00:00", at(2024, 2, 2)),
        (2, None, 1, 1, "50.00", "listo", True, "2024-01-31 10:00:00", at(2024, 2, 2)),
        new, new, (None, *new[1:])]
    spark.createDataFrame(orders, schemas.OPERATIONAL["food_orders"]).write.parquet(f"{source}/food_orders.parquet")
    spark.createDataFrame(changes, schemas.ORDER_UPDATES).write.parquet(f"{source}/order_updates.parquet")
    for name in ("restaurants", "products"):
        spark.createDataFrame([], schemas.OPERATIONAL[name]).write.parquet(f"{source}/{name}.parquet")

    latest = jobs.latest_order_versions(spark, source).select("id", "user_id", "total_price", "changes")
    assert sorted((i, u, str(p), n) for i, u, p, n in latest.collect()) == [
        (1, "user001", "60.00", 2), (2, None, "50.00", 1), (3, "user001", "50.00", 0), (4, "user002", "70.00", 1)]
    for job in (jobs.incremental_order_merge, jobs.streaming_order_upsert):
        fact = job(spark, source).select("pedido_id", "total").collect()
        assert sorted((i, str(t)) for i, t in fact) == [(1, "60.00"), (3, "50.00"), (4, "70.00")]
    assert [tuple(r) for r in jobs.streaming_sales_by_month(spark, source).collect()] == [
        (2024, 1, 110.0, 2), (2024, 2, 70.0, 1)]


def test_a_batch_writes_only_what_it_changes(spark, sf0001, scratch_dir):
    """Small batches add their own rows; a merge keeps the result and drops what the one before replaced."""
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet")
    ids = [r[0] for r in orders.where("id is not null").select("id").distinct().orderBy("id").limit(40).collect()]
    root = f"{scratch_dir}/small"
    state = OrderState(spark, root)
    state.initialise(orders)

    def change(status: str, hour: int):
        rows = [(i, "user001", 1, 1, "9.50", status, True, "2024-03-01 10:00:00", dt.datetime(2030, 1, 1, hour))
                for i in ids]
        return spark.createDataFrame(rows, schemas.ORDER_UPDATES)

    state.apply(change("listo", 1), 0)
    state.apply(change("entregado", 2), 1)
    state.apply(change("tarde", 1), 2)  # recorded before the last one: changes nothing
    written = [spark.read.parquet(f"{root}/changes/base=0/v={v}").count() for v in (1, 2, 3)]
    assert written == [len(ids), len(ids), 0]
    assert os.listdir(f"{root}/history") == ["v=0"]

    def result():
        rows = state.history().where(F.col("id").isin(ids)).select("order_status").distinct().collect()
        return [r[0] for r in rows], state.fact().count(), sorted(map(tuple, state.monthly().collect()))

    once = result()
    assert once[0] == ["entregado"]
    state.merge()
    assert result() == once and state.latest_commit()["base"] == 4
    state.apply(change("cancelado", 3), 3)
    state.merge()
    assert result()[0] == ["cancelado"]
    assert sorted(os.listdir(f"{root}/history")) == ["v=4", "v=6"]
    assert os.listdir(f"{root}/changes/base=0") == []


def test_every_bucket_is_written_by_a_task_of_its_own(spark, scratch_dir):
    state = OrderState(spark, scratch_dir, buckets=16)
    state.initialise(spark.createDataFrame(
        [(i, "u1", 2, 3, "10.50", "listo", True, "2025-01-01 12:00:00") for i in range(400)],
        schemas.OPERATIONAL["food_orders"]))
    files = list(Path(scratch_dir).glob("history/v=0/bucket=*/part-*.parquet"))
    assert len(files) == 16 and len({f.name.split("-")[1] for f in files}) == 16
