"""The money and time readers agree with the reference SQL on odd text."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from comanda.functions.parsing import parse_money, parse_time
from comanda.operators import star, reports

MONEY_SQL = ("CASE WHEN regexp_full_match(trim(s), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
             "THEN TRY_CAST(trim(s) AS DECIMAL(10,2)) END")
TIME_SQL = ("CASE WHEN regexp_full_match(trim(s), '[0-9]{4}-[0-9]{2}-[0-9]{2}"
            "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,9})?)?') "
            "THEN TRY_CAST(trim(s) AS TIMESTAMP) END")


def _money_texts(rng: random.Random, n: int) -> list[str | None]:
    out = [None, "", " ", "abc", "1e3", "NaN", "+5", "-0.005", ".5", "5.", "99999999.994",
           "99999999.995", "-99999999.995", "100000000", "250000000.00", " 12.345 ", "1,00"]
    for _ in range(n):
        whole = str(rng.randint(0, 10 ** rng.randint(1, 9)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 4)))
        text = whole + ("." + frac if frac or rng.random() < 0.2 else "")
        if rng.random() < 0.2:
            text = rng.choice(["-", "+"]) + text
        text = " " * rng.randint(0, 2) + text + " " * rng.randint(0, 2)
        out.append(text)
    return out


def _time_texts(rng: random.Random, n: int) -> list[str | None]:
    out = [None, "", "not-a-date", "2025-02-30 12:00:00", "2024-02-29", "2023-02-29",
           "2025-06-01 24:00:00", "2025-06-01 23:59:60", "2025-6-1", "2025-06",
           "2025-06-01T10:00:00", " 2025-06-01 10:00:00 ", "2025-06-01 10:00:00.123456",
           "2025-12-31 23:59:59.9"]
    for _ in range(n):
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        text = f"{y:04d}-{m:02d}-{d:02d}"
        if rng.random() < 0.7:
            text += f" {rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
            if rng.random() < 0.3:
                text += "." + str(rng.randint(0, 999999)).zfill(6)[: rng.randint(1, 6)]
        out.append(" " * rng.randint(0, 1) + text)
    return out


def _duck(sql: str, values: list) -> dict:
    con = duckdb.connect()
    con.execute("CREATE TABLE t(i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return dict(con.sql(f"SELECT i, {sql} FROM t").fetchall())


def test_money_reader_matches_sql(spark):
    values = _money_texts(random.Random(7), 400)
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    got = {r.i: r.v for r in df.select("i", parse_money("s").alias("v")).collect()}
    assert got == _duck(MONEY_SQL, values)


def test_time_reader_matches_sql(spark):
    values = _time_texts(random.Random(11), 400)
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    got = {r.i: r.v for r in df.select("i", parse_time("s").alias("v")).collect()}
    assert got == _duck(TIME_SQL, values)


def test_monthly_sales_same_at_both_grains(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/food_orders.parquet")
    by_date = reports.sales_by_month(star.order_facts(orders, "date")).collect()
    by_instant = reports.sales_by_month(star.order_facts(orders, "timestamp")).collect()
    assert by_date == by_instant
    fact = star.order_facts(orders, "timestamp")
    total = fact.agg(F.sum("total"), F.count("*")).first()
    assert sum(r.num_pedidos for r in by_date) == total[1]
