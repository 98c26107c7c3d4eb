"""Sessions of orders that a user places shortly after one another.

An order holds a single dish, so a meal is often several orders. A stream
appends the orders of every micro-batch, typed and in a folder of their own that
a repeated batch replaces; sessions are derived from the stored orders by the
same function as in a batch run. So an order counts however late it arrives,
and may join two sessions. Repeated orders are stored as they come: a repeat may
arrive in another batch, so they are removed where sessions are derived.

Sessions are first found within each user's day and then joined across days
that touch: a user with a large share of all orders is spread over many tasks.
One shuffle by user and day serves both the removal of repeats and the sessions
within the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.parsing import parse_money, parse_time
from comanda.operators.repeats import without_repeats
from comanda.operators.service import micros
from comanda.sources.files import is_folder

GAP_MINUTES = 30
SUM_TYPE = T.DecimalType(38, 2)


def timed_orders(food_orders: DataFrame) -> DataFrame:
    """id, user_id, time and amount of complete orders; a date alone is no time."""
    time = F.when(F.length(F.trim("order_date")) > 10, parse_time("order_date"))
    return food_orders.where("restaurant_id is not null and product_id is not null").select(
        "id", "user_id", "restaurant_id", "product_id", "order_status", "pick_in_site",
        time.alias("time"), parse_money("total_price").alias("amount")).dropna(
        subset=["id", "user_id", "time", "amount"])


def _joined(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Spans (inicio, fin, n, total) of each key, joined where the next begins within ``gap``.

    Only the first span of each session is kept. Its count and sum are those of all
    spans before the next session less those before its own, so sessions need no
    grouping after the sort, which would hold nearly every order in memory again.
    """
    order = W.partitionBy(*keys).orderBy("inicio", "fin")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    whole = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    sums = {"fin": F.max("fin"), "n": F.sum("n"), "total": F.sum(F.col("total").cast(SUM_TYPE))}
    firsts = rows.select(*keys, "inicio", *[v.over(before).alias(f"{c}_before") for c, v in sums.items()],
                         *[v.over(whole).alias(f"{c}_whole") for c, v in sums.items()]).where(
        F.col("fin_before").isNull() | (micros(F.col("inicio")) - micros(F.col("fin_before")) > gap))

    def until_next(c: str) -> Column:
        return F.coalesce(F.lead(f"{c}_before").over(W.partitionBy(*keys).orderBy("inicio")), f"{c}_whole")

    return firsts.select(*keys, "inicio", until_next("fin").alias("fin"), *[
        (until_next(c) - F.coalesce(f"{c}_before", F.lit(0))).cast(kind).alias(c)
        for c, kind in (("n", "bigint"), ("total", SUM_TYPE))])


def order_sessions(orders: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session of :func:`timed_orders` rows; exact repeats count once.

    An order at most ``gap_minutes`` after the user's previous one belongs to
    the same session.
    """
    gap = gap_minutes * 60_000_000
    once = without_repeats(orders.withColumn("day", F.col("time").cast("date")), "user_id", "day")
    spans = once.select("user_id", "day", F.col("time").alias("inicio"), F.col("time").alias("fin"),
                        F.lit(1).alias("n"), F.col("amount").alias("total"))
    return _joined(_joined(spans, ["user_id", "day"], gap), ["user_id"], gap).select(
        "user_id", "inicio", "fin", F.col("n").alias("num_pedidos"), F.col("total").cast("double").alias("total_gastado"))


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1_000) -> DataFrame:
    """A stream of the order table at ``path``: one Parquet file, or a folder of them."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def collect_orders(stream: DataFrame, root: str) -> DataFrame:
    """Store every order that the stream holds now under ``root``, then return all stored ones, repeats included.

    A restart with the same ``root`` goes on where the last run stopped.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        timed_orders(batch).write.mode("overwrite").parquet(f"{root}/orders/batch={batch_id:012d}")

    (stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    schema = timed_orders(stream).schema
    return stream.sparkSession.read.schema(schema).parquet(f"{root}/orders/batch=*")


# Reference SQL (DuckDB dialect).
ORDER_SESSIONS_SQL = r"""
WITH o AS (
  SELECT DISTINCT id, user_id, restaurant_id, product_id, order_status, pick_in_site,
    CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(total_price) AS DECIMAL(10,2)) END AS amount,
    CASE WHEN regexp_full_match(trim(order_date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')
         THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS ts
  FROM food_orders),
f AS (SELECT * FROM o WHERE id IS NOT NULL AND user_id IS NOT NULL AND restaurant_id IS NOT NULL
      AND product_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - LAG(ts) OVER w <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS starts
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)),
n AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ts, id) AS session FROM s)
SELECT user_id, MIN(ts) AS inicio, MAX(ts) AS fin, COUNT(*) AS num_pedidos, CAST(SUM(amount) AS DOUBLE) AS total_gastado
FROM n GROUP BY user_id, session
"""
