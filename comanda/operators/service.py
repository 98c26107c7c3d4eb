"""How well restaurants serve: tables held at once, and time from order to delivery.

A busy restaurant may hold a large share of all rows. Occupancy is therefore
swept day by day over counts per time, and percentiles are first narrowed down
to one minute by a histogram, so no task ever orders all rows of a restaurant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from comanda.functions.parsing import parse_time

STAY_MINUTES = 120
_MINUTE = 60_000_000
_DAY = 24 * 60 * _MINUTE


def micros(time: Column) -> Column:
    """Microseconds of a time without zone since 1970, whatever the session's zone."""
    second = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    return (F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * _DAY
            + (F.hour(time) * 60 + F.minute(time)).cast("long") * _MINUTE + second)


def table_occupancy(reservations: DataFrame, restaurants: DataFrame,
                    stay_minutes: int = STAY_MINUTES) -> DataFrame:
    """Most tables held at once per restaurant and day, beside the tables there are.

    Confirmed reservations hold one table from their time until ``stay_minutes``
    later, also past midnight. The most are held at the time of some
    reservation, so only those are looked at.
    """
    stay = stay_minutes * _MINUTE
    counts = (reservations.where("status = 'confirmada' and reservation_time is not null")
              .groupBy("restaurant_id", micros(F.col("reservation_time")).alias("at"))
              .agg(F.count("*").alias("n")))
    # A reservation is seen from its own day and from every later one on which it still holds a table.
    first, last = F.floor(F.col("at") / _DAY), F.floor((F.col("at") + stay - 1) / _DAY)
    seen = counts.select("*", first.alias("own"), F.explode(F.sequence(first, F.greatest(first, last))).alias("day"))
    held = F.sum("n").over(W.partitionBy("restaurant_id", "day").orderBy("at").rangeBetween(1 - stay, 0))
    days = (seen.withColumn("held", held).where("own = day").groupBy("restaurant_id", "day")
            .agg(F.sum("n").alias("num_reservas"), F.max("held").alias("mesas_ocupadas")))
    tables = restaurants.select(F.col("id").alias("restaurant_id"), F.col("table_quantity").alias("mesas"))
    return days.join(tables, "restaurant_id", "left").select(
        F.col("restaurant_id").alias("restaurante_id"),
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("fecha"),
        "num_reservas", "mesas_ocupadas", "mesas", (F.col("mesas_ocupadas") > F.col("mesas")).alias("sobrecupo"))


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float],
                      width: int = _MINUTE) -> DataFrame:
    """Per group, its row count ``n`` and the least value that each share of its rows does not exceed.

    ``value`` is a whole number. Counts per range of ``width`` tell in which
    range a percentile lies and how many rows come before; only the values of
    that range are then put in order.
    """
    counts = rows.groupBy(*keys, F.floor(F.col(value) / width).alias("range"), value).agg(F.count("*").alias("n"))
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    order = W.partitionBy(*keys).orderBy("range")
    ranges = ranges.withColumn("upto", F.sum("n").over(order)).withColumn(
        "total", F.sum("n").over(W.partitionBy(*keys)))
    names = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(share).cast("decimal(6,5)").alias("share"))
                                for name, share in shares.items())))
    wanted = (ranges.select("*", names.alias("p"))
              .withColumn("rank", F.greatest(F.lit(1), F.ceil(F.col("total") * F.col("p.share"))))
              .where("rank <= upto and rank > upto - n")
              .select(*keys, "range", "total", "p.name", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    inside = counts.withColumn("upto", F.sum("n").over(W.partitionBy(*keys, "range").orderBy(value)))
    found = inside.join(wanted, [*keys, "range"]).where("rank <= upto and rank > upto - n")
    return found.groupBy(*keys).agg(F.max("total").alias("n"), *(
        F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in shares))


def delivery_times(order_updates: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Median and 90th percentile of minutes from order to delivery, per restaurant and month.

    An order starts at its earliest order time with a time of day, and is
    delivered at the earliest change that says so. Orders that the extract
    already shows as delivered are left out, as nobody recorded when.
    """
    placed = F.when(F.length(F.trim("order_date")) > 10, parse_time("order_date"))
    orders = (order_updates.where("id is not null and restaurant_id is not null")
              .groupBy("id", "restaurant_id").agg(
                  F.min(placed).alias("start"),
                  F.min(F.when(F.col("order_status") == "entregado", F.col("changed_at"))).alias("end"))
              .where("start is not null and end >= start"))
    known = food_orders.where("order_status = 'entregado'").select("id")
    timed = orders.join(known, "id", "left_anti").select(
        F.col("restaurant_id").alias("restaurante_id"), F.year("start").alias("anio"), F.month("start").alias("mes"),
        (micros(F.col("end")) - micros(F.col("start"))).alias("took"))
    found = exact_percentiles(timed, ["restaurante_id", "anio", "mes"], "took", {"p50": 0.5, "p90": 0.9})
    return found.select("restaurante_id", "anio", "mes", F.col("n").alias("num_entregados"),
                        (F.col("p50") / _MINUTE).alias("minutos_p50"), (F.col("p90") / _MINUTE).alias("minutos_p90"))


# Reference SQL (DuckDB dialect) for the reports above.
TABLE_OCCUPANCY_SQL = """
WITH c AS (SELECT restaurant_id AS r, reservation_time AS t FROM reservations
           WHERE status = 'confirmada' AND reservation_time IS NOT NULL),
held AS (SELECT r, t, COUNT(*) OVER (PARTITION BY r ORDER BY t
           RANGE BETWEEN INTERVAL 7199999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n FROM c)
SELECT r AS restaurante_id, CAST(t AS DATE) AS fecha, COUNT(*) AS num_reservas, MAX(n) AS mesas_ocupadas,
       any_value(table_quantity) AS mesas, MAX(n) > any_value(table_quantity) AS sobrecupo
FROM held LEFT JOIN restaurants ON id = r GROUP BY 1, 2
"""

DELIVERY_TIMES_SQL = r"""
WITH o AS (
  SELECT id, restaurant_id AS r,
    MIN(CASE WHEN regexp_full_match(trim(order_date),
             '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')
        THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END) AS s,
    MIN(changed_at) FILTER (order_status = 'entregado') AS e
  FROM order_updates WHERE id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT r, year(s) AS anio, month(s) AS mes, epoch_us(e) - epoch_us(s) AS took FROM o
      WHERE e >= s AND id NOT IN (SELECT id FROM food_orders WHERE order_status = 'entregado'))
SELECT r AS restaurante_id, CAST(anio AS INTEGER), CAST(mes AS INTEGER), COUNT(*) AS num_entregados,
       quantile_disc(took, 0.5) / 6e7 AS minutos_p50, quantile_disc(took, 0.9) / 6e7 AS minutos_p90
FROM d GROUP BY ALL
"""
