"""Orders as they were known at any past time, and the steps they took.

Every version of an order is stored with the time from which it was known and
the one at which the next version replaced it. A report as of a date counts the
versions known then. For many dates at once a version is not compared with each
of them: it adds its amount at the first date that knows it and takes it off
at the first one that knows better, and running totals give every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators import versions
from comanda.operators.joins import checked_broadcast

SUM_TYPE = T.DecimalType(38, 2)


def order_periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Typed versions of every order with ``known_from`` and ``known_to``.

    The row of the order table is known from the start (NULL), a change from
    its ``changed_at``, each until the next one; the last has no end (NULL). Of
    changes recorded at the same time only the greatest is ever known. All
    versions of an order are brought together once, for the grouping and the window.
    """
    each = versions.typed(versions.as_candidates(orders, changes).repartition("id")).groupBy("id", "changed_at").agg(
        F.max(F.struct(*versions.VALUE_COLUMNS)).alias("v"))
    following = F.lead("changed_at").over(W.partitionBy("id").orderBy(F.col("changed_at").asc_nulls_first()))
    return each.select("id", "v.*", F.col("changed_at").alias("known_from"), following.alias("known_to"))


def month_ends(changes: DataFrame) -> list[dt.date]:
    """The first day after each month in which a change was recorded."""
    months = changes.where("changed_at is not null").select(
        F.add_months(F.trunc("changed_at", "month"), 1).alias("d")).distinct()
    return sorted(row["d"] for row in months.collect())


def sales_as_known(periods: DataFrame, cut_offs: list[dt.date]) -> DataFrame:
    """Monthly sales as a report made at the start of each cut-off date would show them."""
    dates = sorted(set(cut_offs))
    steps = F.array(*(F.lit(d) for d in dates)).cast("array<date>")

    def first_after(time: Column) -> Column:
        """Number of the first cut-off that lies after ``time``."""
        return F.size(F.filter(steps, lambda d: d.cast("timestamp_ntz") <= time))

    counted = periods.where("user_id is not null and total_price is not null and order_date is not null")
    since = F.greatest("order_date", "known_from")  # NULL counts as no limit
    until = F.when(F.col("known_to").isNotNull(), first_after(F.col("known_to"))).otherwise(len(dates))
    spans = counted.select(F.year("order_date").alias("anio"), F.month("order_date").alias("mes"), "total_price",
                           first_after(since).alias("start"), until.alias("stop")).where("start < stop")
    moves = spans.select("anio", "mes", "total_price", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("sign")))).alias("m"))
    deltas = moves.groupBy("anio", "mes", F.col("m.at").alias("at")).agg(
        F.sum((F.col("total_price") * F.col("m.sign")).cast(SUM_TYPE)).alias("ventas"), F.sum("m.sign").alias("num"))
    # One row per month and cut-off from here on.
    grid = deltas.select("anio", "mes").distinct().select("anio", "mes", F.posexplode(steps).alias("at", "fecha_corte"))
    so_far = W.partitionBy("anio", "mes").orderBy("at")
    totals = grid.join(deltas, ["anio", "mes", "at"], "left").select(
        "fecha_corte", "anio", "mes", F.sum("ventas").over(so_far).cast("double").alias("total_ventas"),
        F.sum("num").over(so_far).alias("num_pedidos"))
    return totals.where("num_pedidos > 0")


def status_steps(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """How often each restaurant's orders went from one status to another.

    A missing status is one of its own. Only orders with a change can take a
    step, so the others are dropped before anything is put in order.
    """
    changed = checked_broadcast(changes.where("id is not null").select("id").distinct())
    rows = versions.as_candidates(orders.join(changed, "id", "left_semi").distinct(), changes)
    order = W.partitionBy("id").orderBy("_is_change", "changed_at", *(
        F.col(c).asc_nulls_first() for c in versions.VALUE_COLUMNS))
    steps = versions.typed(rows).select(
        F.col("restaurant_id").alias("restaurante_id"), F.lag("order_status").over(order).alias("estado_previo"),
        F.col("order_status").alias("estado"), F.lag(F.lit(True)).over(order).alias("follows"))
    return (steps.where("follows").where(~F.col("estado").eqNullSafe(F.col("estado_previo")))
            .groupBy("restaurante_id", "estado_previo", "estado").agg(F.count("*").alias("num_pasos")))


# Reference SQL (DuckDB dialect) for the reports above.
VERSIONS_CTE_SQL = r"""
raw AS (
  SELECT DISTINCT *, CAST(NULL AS TIMESTAMP) AS changed_at FROM food_orders
  UNION ALL SELECT DISTINCT * FROM order_updates WHERE id IS NOT NULL),
v AS (SELECT id, user_id, restaurant_id, product_id,
    CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(total_price) AS DECIMAL(10,2)) END AS amount, order_status, pick_in_site,
    CASE WHEN regexp_full_match(trim(order_date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS ts, changed_at FROM raw)"""

SALES_AS_KNOWN_SQL = "WITH " + VERSIONS_CTE_SQL + """,
cut AS (SELECT DISTINCT CAST(date_trunc('month', changed_at) + INTERVAL 1 MONTH AS DATE) AS c FROM order_updates),
known AS (SELECT c, v.*, ROW_NUMBER() OVER (PARTITION BY c, id ORDER BY changed_at DESC NULLS LAST,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, product_id DESC NULLS LAST, amount DESC NULLS LAST,
    order_status DESC NULLS LAST, pick_in_site DESC NULLS LAST, ts DESC NULLS LAST) AS n
  FROM cut JOIN v ON changed_at IS NULL OR changed_at < c)
SELECT c AS fecha_corte, CAST(year(ts) AS INTEGER) AS anio, CAST(month(ts) AS INTEGER) AS mes,
       CAST(SUM(amount) AS DOUBLE) AS total_ventas, COUNT(*) AS num_pedidos
FROM known WHERE n = 1 AND user_id IS NOT NULL AND amount IS NOT NULL AND ts < c GROUP BY ALL
"""

STATUS_STEPS_SQL = "WITH " + VERSIONS_CTE_SQL + """,
s AS (SELECT restaurant_id, order_status, LAG(order_status) OVER w AS previous, ROW_NUMBER() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, user_id NULLS FIRST, restaurant_id NULLS FIRST,
    product_id NULLS FIRST, amount NULLS FIRST, order_status NULLS FIRST, pick_in_site NULLS FIRST, ts NULLS FIRST))
SELECT restaurant_id AS restaurante_id, previous AS estado_previo, order_status AS estado, COUNT(*) AS num_pasos
FROM s WHERE n > 1 AND order_status IS DISTINCT FROM previous GROUP BY ALL
"""
