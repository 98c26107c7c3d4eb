"""Reports on how restaurants and users behave: statuses, reservations, retention.

Every report counts per key first, so joins and windows only see one row per
restaurant, user or cohort and period, never single orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.parsing import parse_time
from comanda.operators.star import FACT_CTE_SQL


def _dated(food_orders: DataFrame) -> DataFrame:
    """Orders with a readable time as ``fecha``, exact repeats once."""
    return food_orders.distinct().withColumn("fecha", parse_time("order_date")).where(
        F.col("fecha").isNotNull())


def order_status_mix(food_orders: DataFrame) -> DataFrame:
    """Share of each order status among a restaurant's orders of a month.

    Statuses count as stored, in their exact spelling; a NULL status is a group
    of its own.
    """
    month = ("restaurante_id", "anio", "mes")
    counts = _dated(food_orders).groupBy(
        F.col("restaurant_id").alias("restaurante_id"), F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"), "order_status").agg(F.count("*").alias("num_pedidos"))
    return counts.withColumn(
        "proporcion", F.col("num_pedidos") / F.sum("num_pedidos").over(Window.partitionBy(*month)))


def reservations_and_orders(reservations: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Number of reservations and of orders per restaurant and day.

    A day with only one of the two stays, with 0 for the other.
    """
    def per_day(rows: DataFrame, time: str, count: str) -> DataFrame:
        return rows.groupBy(F.col("restaurant_id").alias("restaurante_id"),
                            F.col(time).cast("date").alias("fecha")).agg(F.count("*").alias(count))

    reserved = per_day(reservations.where(F.col("reservation_time").isNotNull()),
                       "reservation_time", "num_reservas")
    ordered = per_day(_dated(food_orders), "fecha", "num_pedidos")
    both = reserved.unionByName(ordered, allowMissingColumns=True)
    return both.groupBy("restaurante_id", "fecha").agg(*(
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("num_reservas", "num_pedidos")))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Users who order again in the months after their first order, per first month."""
    active = fact.select("user_id", F.trunc("fecha", "month").alias("month")).distinct()
    joined = active.withColumn("cohorte", F.min("month").over(Window.partitionBy("user_id")))
    apart = (12 * (F.year("month") - F.year("cohorte")) + F.month("month") - F.month("cohorte"))
    counts = joined.groupBy("cohorte", apart.alias("meses")).agg(F.count("*").alias("usuarios"))
    # Every user of a cohort orders in its first month, so that month counts them all.
    total = F.first("usuarios").over(Window.partitionBy("cohorte").orderBy("meses"))
    return counts.withColumn("total_usuarios", total).withColumn(
        "retencion", F.col("usuarios") / F.col("total_usuarios"))


# Reference SQL (DuckDB dialect) for the reports above.
_DATED_CTE_SQL = r"""
dated AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(order_date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS ts
    FROM (SELECT DISTINCT * FROM food_orders))
  WHERE ts IS NOT NULL)"""

ORDER_STATUS_MIX_SQL = "WITH " + _DATED_CTE_SQL + """
SELECT restaurant_id AS restaurante_id, CAST(year(ts) AS INTEGER) AS anio,
       CAST(month(ts) AS INTEGER) AS mes, order_status, COUNT(*) AS num_pedidos,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY restaurant_id, year(ts), month(ts)) AS proporcion
FROM dated GROUP BY restaurant_id, year(ts), month(ts), order_status
"""

RESERVATIONS_AND_ORDERS_SQL = "WITH " + _DATED_CTE_SQL + """,
r AS (SELECT restaurant_id, CAST(reservation_time AS DATE) AS d, COUNT(*) AS n
      FROM reservations WHERE reservation_time IS NOT NULL GROUP BY 1, 2),
o AS (SELECT restaurant_id, CAST(ts AS DATE) AS d, COUNT(*) AS n FROM dated GROUP BY 1, 2)
SELECT COALESCE(r.restaurant_id, o.restaurant_id) AS restaurante_id, COALESCE(r.d, o.d) AS fecha,
       COALESCE(r.n, 0) AS num_reservas, COALESCE(o.n, 0) AS num_pedidos
FROM r FULL JOIN o ON r.restaurant_id = o.restaurant_id AND r.d = o.d
"""

CUSTOMER_RETENTION_SQL = "WITH " + FACT_CTE_SQL + """,
first_month AS (SELECT user_id, CAST(date_trunc('month', MIN(fecha)) AS DATE) AS cohorte
                FROM fact GROUP BY user_id),
size AS (SELECT cohorte, COUNT(*) AS n FROM first_month GROUP BY cohorte)
SELECT cohorte, CAST(date_diff('month', cohorte, fecha) AS INTEGER) AS meses,
       COUNT(DISTINCT user_id) AS usuarios, ANY_VALUE(n) AS total_usuarios,
       COUNT(DISTINCT user_id) / ANY_VALUE(n) AS retencion
FROM fact JOIN first_month USING (user_id) JOIN size USING (cohorte) GROUP BY 1, 2
"""
