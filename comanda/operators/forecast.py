"""Sales forecast per restaurant for the months after the history ends.

The model extends the consumption-trend and growth reports:

* history: sales per restaurant and month, months without orders counted as
  zero between the restaurant's first month and the last month of the data;
* trend: a least-squares line per restaurant over its months
  (``regr_slope`` / ``regr_intercept``, ordinary aggregates);
* season: one index per calendar month, pooled over all restaurants -
  sales in that month divided by the trend's value there - so a December peak
  learnt from every restaurant applies to each of them;
* forecast: trend x season for each month ahead, never below zero, with a
  band of +/- 1.96 residual standard deviations of the restaurant's fit.

Everything is grouped work over one row per (restaurant, month); the busiest
restaurant is one group of at most as many rows as there are months. The
season table has twelve rows, a proven bound for its broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators.joins import materialise

SUM_TYPE = T.DecimalType(38, 2)

# Restaurants that must have sales in a month for the history to reach it.
MIN_ACTIVE_SHARE = 0.05


def monthly_history(fact: DataFrame, last_month: int | None = None) -> DataFrame:
    """(restaurante_id, t, ventas) with zero-sales months filled in.

    ``t`` counts months (year * 12 + month - 1). The history of each
    restaurant runs from its first month with orders to ``last_month``. Months
    before the first and, by default, after the last one in which at least
    ``MIN_ACTIVE_SHARE`` of all restaurants sold something are left out, so
    stray dates in the past or future do not move it.
    """
    m = (fact.groupBy("restaurante_id",
                      (F.year("fecha") * 12 + F.month("fecha") - 1).alias("t"))
         .agg(F.sum(F.col("total").cast(SUM_TYPE)).cast("double").alias("ventas")))
    # One row per restaurant and month: stored once, read by every later step.
    m = materialise(m)
    # A single restaurant never opens or ends the history, unless there is only one.
    known = m.select("restaurante_id").distinct().count()
    active = max(known * MIN_ACTIVE_SHARE, min(2, known))
    first, last = (m.groupBy("t").count().where(F.col("count") >= active)
                   .agg(F.min("t"), F.max("t")).first())
    m = m.where(F.col("t").between(F.lit(first), F.lit(last if last_month is None else last_month)))
    last_month = last if last_month is None else last_month
    spans = m.groupBy("restaurante_id").agg(F.min("t").alias("_first"))
    grid = spans.select("restaurante_id",
                        F.explode(F.sequence("_first", F.lit(last_month))).alias("t"))
    return (grid.join(m, ["restaurante_id", "t"], "left")
            .select("restaurante_id", "t", F.coalesce("ventas", F.lit(0.0)).alias("ventas")))


def fit(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-restaurant trend lines and the pooled seasonal index by calendar month."""
    lines = history.groupBy("restaurante_id").agg(
        F.count(F.lit(1)).alias("meses_historia"),
        F.max("t").alias("_last"),
        F.avg("ventas").alias("_mean"),
        F.regr_slope("ventas", "t").alias("_slope"),
        F.regr_intercept("ventas", "t").alias("_intercept"),
    ).select(
        "restaurante_id", "meses_historia", "_last",
        F.coalesce("_slope", F.lit(0.0)).alias("_slope"),
        F.coalesce("_intercept", F.col("_mean")).alias("_intercept"),
    )
    trend = history.join(lines, "restaurante_id").withColumn(
        "_trend", F.col("_intercept") + F.col("_slope") * F.col("t"))
    season = (trend.where(F.col("_trend") > 0)
              .groupBy((F.col("t") % 12 + 1).alias("mes"))
              .agg((F.sum("ventas") / F.sum("_trend")).alias("_season")))
    resid = (trend.join(F.broadcast(season), (F.col("t") % 12 + 1) == season["mes"], "left")
             .withColumn("_fitted", F.col("_trend") * F.coalesce("_season", F.lit(1.0)))
             .groupBy("restaurante_id")
             .agg(F.coalesce(F.stddev_pop(F.col("ventas") - F.col("_fitted")), F.lit(0.0))
                  .alias("_sigma")))
    return lines.join(resid, "restaurante_id"), season


def forecast_monthly_sales(fact: DataFrame, restaurants: DataFrame | None = None,
                           horizon: int = 3, last_month: int | None = None) -> DataFrame:
    """Forecast ``horizon`` months after the history for every restaurant.

    Columns: restaurante_id, nombre (NULL when the restaurant is unknown),
    anio, mes, horizonte (1..horizon), ventas_previstas, limite_inferior,
    limite_superior, meses_historia.
    """
    history = monthly_history(fact, last_month)
    lines, season = fit(history)
    ahead = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon))))
                         .alias("horizonte"))
    ahead = ahead.withColumn("_t", F.col("_last") + F.col("horizonte"))
    ahead = ahead.join(F.broadcast(season), (F.col("_t") % 12 + 1) == season["mes"], "left")
    point = ((F.col("_intercept") + F.col("_slope") * F.col("_t"))
             * F.coalesce("_season", F.lit(1.0)))
    out = ahead.select(
        "restaurante_id",
        (F.floor(F.col("_t") / 12)).cast("int").alias("anio"),
        (F.col("_t") % 12 + 1).cast("int").alias("mes"),
        F.col("horizonte").cast("int").alias("horizonte"),
        F.greatest(point, F.lit(0.0)).alias("ventas_previstas"),
        F.greatest(point - 1.96 * F.col("_sigma"), F.lit(0.0)).alias("limite_inferior"),
        F.greatest(point + 1.96 * F.col("_sigma"), F.lit(0.0)).alias("limite_superior"),
        F.col("meses_historia").cast("int").alias("meses_historia"),
    )
    if restaurants is not None:
        names = restaurants.select(F.col("id").alias("restaurante_id"),
                                   F.col("name").alias("nombre")).dropDuplicates(["restaurante_id"])
        out = out.join(names, "restaurante_id", "left")
    else:
        out = out.withColumn("nombre", F.lit(None).cast("string"))
    return out.select("restaurante_id", "nombre", "anio", "mes", "horizonte", "ventas_previstas",
                      "limite_inferior", "limite_superior", "meses_historia"
                      ).orderBy("restaurante_id", "horizonte")
