"""Monthly sales statements for restaurant owners, with later corrections as adjustments.

A statement shows what was known when its month ended. An order version that
becomes known, or is replaced, in a later month than the order's own moves the
difference into that month's statement, so issued ones never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.past import SUM_TYPE, VERSIONS_CTE_SQL
from comanda.sources import files


def owner_statements(periods: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Sales and adjustments per owner and month, from ``past.order_periods``."""
    owners = restaurants.where("owner_id is not null").groupBy(F.col("id").alias("restaurant_id")).agg(
        F.min("owner_id").alias("owner_id"))
    counted = periods.where("user_id is not null and total_price is not null and order_date is not null").select(
        "restaurant_id", F.col("total_price").cast(SUM_TYPE).alias("amount"),
        *(F.trunc(time, "month").alias(name) for name, time in (
            ("own", "order_date"), ("since", "known_from"), ("until", "known_to"))))
    zero = F.lit(0).cast(SUM_TYPE)

    def entry(month: str, sale, adjustment, orders: int):
        return F.struct(F.col(month).alias("month"), sale.alias("sale"), adjustment.alias("adjustment"),
                        F.lit(orders).alias("orders"))

    in_time = F.expr("(since is null or since <= own) and (until is null or until > own)")
    entries = F.array_compact(F.array(
        F.when(in_time, entry("own", F.col("amount"), zero, 1)),
        F.when(F.expr("since > own"), entry("since", zero, F.col("amount"), 0)),
        F.when(F.expr("until > own"), entry("until", zero, (-F.col("amount")).cast(SUM_TYPE), 0))))
    rows = counted.select("restaurant_id", F.explode(entries).alias("e")).groupBy("restaurant_id", "e.month").agg(
        *(F.sum(f"e.{c}").alias(c) for c in ("sale", "adjustment", "orders")))
    return rows.join(owners, "restaurant_id").groupBy("owner_id", "month").agg(
        F.sum("sale").cast("decimal(20,2)").alias("ventas"),
        F.sum("adjustment").cast("decimal(20,2)").alias("ajustes"), F.sum("orders").alias("orders")).where(
        "orders > 0 or ajustes != 0").select(
        "owner_id", F.year("month").alias("anio"), F.month("month").alias("mes"), "ventas", "ajustes")


def issue(statements: DataFrame, folder: str) -> DataFrame:
    """Add the months after the last issued one to ``folder``; returns all issued statements.

    Each owner's lie in a folder of their own. Give only months that have ended.
    """
    spark = statements.sparkSession
    if files.exists(spark, f"{folder}/_SUCCESS"):
        last = spark.read.parquet(folder).agg(F.max(F.struct("anio", "mes")).alias("m")).first()["m"]
        if last is not None:
            statements = statements.where(F.struct("anio", "mes") > F.struct(F.lit(last[0]), F.lit(last[1])))
    # The rows are few but the folders many: a fixed number of tasks keeps all cores writing them.
    tasks = 4 * spark.sparkContext.defaultParallelism
    (statements.withColumn("owner", F.col("owner_id")).repartition(tasks, "owner")
     .write.mode("append").partitionBy("owner").parquet(folder))
    return spark.read.schema(statements.schema).parquet(folder).select(*statements.columns)


# Reference SQL (DuckDB dialect): every month-end's view of all orders, compared with the one before.
OWNER_STATEMENTS_SQL = "WITH " + VERSIONS_CTE_SQL + """,
months AS (SELECT DISTINCT date_trunc('month', t) AS m FROM (
    SELECT ts AS t FROM v UNION ALL SELECT changed_at FROM v) WHERE t IS NOT NULL),
ends AS (SELECT m, m AS c, 0 AS now FROM months UNION ALL SELECT m, m + INTERVAL 1 MONTH, 1 FROM months),
owners AS (SELECT id, MIN(owner_id) AS owner_id FROM restaurants WHERE owner_id IS NOT NULL GROUP BY id),
known AS (SELECT m, now, v.*, ROW_NUMBER() OVER (PARTITION BY m, now, id ORDER BY changed_at DESC NULLS LAST,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, product_id DESC NULLS LAST, amount DESC NULLS LAST,
    order_status DESC NULLS LAST, pick_in_site DESC NULLS LAST, ts DESC NULLS LAST) AS n
  FROM ends JOIN v ON changed_at IS NULL OR changed_at < c),
s AS (SELECT owner_id, m, SUM(CASE WHEN now = 1 AND date_trunc('month', ts) = m THEN amount ELSE 0 END) AS ventas,
    SUM(CASE WHEN ts >= m THEN 0 WHEN now = 1 THEN amount ELSE -amount END) AS ajustes,
    COUNT(*) FILTER (WHERE now = 1 AND date_trunc('month', ts) = m) AS orders
  FROM known JOIN owners ON owners.id = restaurant_id
  WHERE n = 1 AND user_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT owner_id, CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes,
       CAST(ventas AS DECIMAL(20,2)) AS ventas, CAST(ajustes AS DECIMAL(20,2)) AS ajustes
FROM s WHERE orders > 0 OR ajustes <> 0
"""
