"""The sales cube: totals over time, restaurant and product with every subtotal.

The orders are added up once, per month, restaurant and product. Every coarser
total then comes from a finer one, never from the orders: first the two
coarser times, then all products or all restaurants, then both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators.joins import materialise
from comanda.operators.star import FACT_CTE_SQL

SUM_TYPE = T.DecimalType(38, 2)


def sales_cube(fact: DataFrame) -> DataFrame:
    """Sales and orders of every level; a column that a row sums over is NULL."""
    columns = ["anio", "mes", "restaurante_id", "producto_id"]

    def rolled(rows: DataFrame, *over: str) -> DataFrame:
        """Totals of ``rows`` over the columns ``over``."""
        kept = [c for c in columns if c not in over]
        types = dict(rows.dtypes)

        def column(name: str) -> Column:
            return F.lit(None).cast(types[name]).alias(name) if name in over else F.col(name)

        return rows.groupBy(*kept).agg(F.sum("ventas").cast(SUM_TYPE).alias("ventas"), F.sum("num").alias("num")
                                       ).select(*map(column, columns), "ventas", "num")

    finest = materialise(fact.groupBy(
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "restaurante_id", "producto_id").agg(
        F.sum(F.col("total").cast(SUM_TYPE)).cast(SUM_TYPE).alias("ventas"), F.count("*").alias("num")))
    by_year = materialise(rolled(finest, "mes"))
    times = finest.unionByName(by_year).unionByName(rolled(by_year, "anio", "mes"))
    # NULL years and months keep the three times apart when products or restaurants are added up.
    by_restaurant = materialise(rolled(times, "producto_id"))
    cube = (times.unionByName(by_restaurant).unionByName(rolled(times, "restaurante_id"))
            .unionByName(rolled(by_restaurant, "restaurante_id", "producto_id")))
    return cube.select(*columns, F.col("ventas").cast("double").alias("total_ventas"), F.col("num").alias("num_pedidos"))


# Reference SQL (DuckDB dialect).
SALES_CUBE_SQL = "WITH " + FACT_CTE_SQL + """,
m AS (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, * FROM fact)
SELECT anio, mes, restaurante_id, producto_id, CAST(SUM(total) AS DOUBLE) AS total_ventas, COUNT(*) AS num_pedidos
FROM m GROUP BY GROUPING SETS (
  (), (restaurante_id), (producto_id), (restaurante_id, producto_id),
  (anio), (anio, restaurante_id), (anio, producto_id), (anio, restaurante_id, producto_id),
  (anio, mes), (anio, mes, restaurante_id), (anio, mes, producto_id), (anio, mes, restaurante_id, producto_id))
"""
