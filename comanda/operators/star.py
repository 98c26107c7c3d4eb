"""The star schema: one order fact and time, product and restaurant dimensions.

Table and column names (``fact_pedidos``, ``dim_tiempo``, ``fecha``, ``total``
...) are the names the warehouse publishes and stay as they are.

``grain`` is ``"date"`` (fecha is the calendar date of the order time) or
``"timestamp"`` (fecha is the order instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.cleaning import cast_columns, drop_incomplete, with_absent
from comanda.operators.repeats import without_repeats
from comanda.schemas import MONEY

GRAINS = ("date", "timestamp")

# Reference SQL (DuckDB dialect) for the fact rule, as common table expressions
# over the raw ``food_orders`` table: money and time read strictly, complete
# rows only, exact repeats once. ``fecha`` is the order instant.
FACT_CTE_SQL = r"""
parsed AS (
  SELECT id, user_id, restaurant_id, product_id,
    CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(total_price) AS DECIMAL(10,2)) END AS total,
    CASE WHEN regexp_full_match(trim(order_date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS ts
  FROM food_orders),
fact AS (
  SELECT DISTINCT id AS pedido_id, user_id, restaurant_id AS restaurante_id,
         product_id AS producto_id, ts AS fecha, total
  FROM parsed
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND restaurant_id IS NOT NULL
    AND product_id IS NOT NULL AND ts IS NOT NULL AND total IS NOT NULL)"""


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def typed_orders(food_orders: DataFrame, grain: str = "date",
                 skip_missing: bool = False) -> DataFrame:
    """Orders with money read as decimal and order_date as date or instant."""
    _check_grain(grain)
    when = "date" if grain == "date" else "timestamp_ntz"
    return cast_columns(food_orders, {"order_date": when, "total_price": MONEY},
                        skip_missing=skip_missing)


FACT_SOURCE_COLUMNS = ["id", "user_id", "restaurant_id", "product_id", "total_price",
                       "order_date"]


def _order_types(grain: str) -> dict:
    _check_grain(grain)
    return {"id": "bigint", "restaurant_id": "bigint", "product_id": "bigint",
            "total_price": MONEY, "order_date": "date" if grain == "date" else "timestamp_ntz"}


def order_facts(food_orders: DataFrame, grain: str = "date",
                skip_missing: bool = False, unique_ids: bool = False) -> DataFrame:
    """``fact_pedidos`` from order rows (staged text or typed), at the given grain.

    Complete rows only, exact repeats once. The projection comes first, so
    nulls in unused columns (status, pickup) never drop an order; orders whose
    product or restaurant is unknown stay. Repeats are removed on the stored
    values before anything is parsed. With ``skip_missing`` an absent column to
    cast counts as all NULL, which leaves no complete order. ``unique_ids`` states
    that no id occurs in two rows, so there are no repeats to look for.
    """
    types = _order_types(grain)
    if skip_missing:
        food_orders = with_absent(food_orders, types)
    raw = food_orders.select(*[c for c in FACT_SOURCE_COLUMNS if c in food_orders.columns])
    distinct = raw if unique_ids else without_repeats(raw)
    typed = cast_columns(distinct, types, skip_missing=skip_missing)
    fact = typed.select(
        F.col("id").alias("pedido_id"),
        F.col("user_id"),
        F.col("restaurant_id").alias("restaurante_id"),
        F.col("product_id").alias("producto_id"),
        F.col("order_date").alias("fecha"),
        F.col("total_price").alias("total"),
    )
    return drop_incomplete(fact)


def time_dimension(food_orders: DataFrame, grain: str = "date") -> DataFrame:
    """``dim_tiempo``: every distinct observed order time (not a dense calendar).

    Built from all order rows, including those the fact drops for other nulls.
    Texts naming the same date (or instant) give one row. They are read first, as
    nearly every order has a text of its own. Dates are few. Equal instants are
    brought together before repeats are removed, in a set number of partitions:
    instants are so short that Spark would otherwise merge partitions until a
    task holds millions of them.
    """
    texts = with_absent(food_orders, ["order_date"]).select("order_date")
    typed = cast_columns(texts, {"order_date": _order_types(grain)["order_date"]})
    times = typed.select(F.col("order_date").alias("fecha")).dropna()
    if grain == "timestamp":
        times = times.repartition(int(times.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fecha")
    times = times.distinct()
    return times.select(
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """``dim_producto``: products with id, name, readable price and menu.

    A product id stored twice gives two rows; names keep case, blanks and
    accent form. Without a price column no product is complete.
    """
    typed = cast_columns(with_absent(products, {"price": MONEY}), {"price": MONEY})
    dim = typed.select(
        F.col("id").alias("producto_id"),
        F.col("name").alias("nombre"),
        F.col("price"),
        F.col("menu_id"),
    )
    return drop_incomplete(dim)


def restaurant_dimension(restaurants: DataFrame) -> DataFrame:
    """``dim_restaurante``: restaurants with a name and an address (empty is kept)."""
    dim = restaurants.select(
        F.col("id").alias("restaurante_id"),
        F.col("name").alias("nombre"),
        F.col("address"),
    )
    return drop_incomplete(dim)


def with_time(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fact rows with their time attributes (inner join on fecha).

    The reports read year and month from fecha itself; this row-level join is
    for consumers that want the dimension's columns beside each order.
    """
    return fact.join(dim_time, "fecha", "inner")


def with_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows with their product (inner join; unknown products drop out)."""
    return fact.join(dim_product, "producto_id", "inner")


def with_restaurant(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Fact rows with their restaurant (inner join; unknown restaurants drop out)."""
    return fact.join(dim_restaurant, "restaurante_id", "inner")


def build_star(food_orders: DataFrame, products: DataFrame, restaurants: DataFrame,
               grain: str = "date", skip_missing: bool = False,
               unique_ids: bool = False) -> dict[str, DataFrame]:
    """The four star tables at the given grain, lazily, from staged or typed rows."""
    if grain != "date" and skip_missing:
        raise ValueError("only the date-grain build skips missing columns")
    return {
        "dim_tiempo": time_dimension(food_orders, grain),
        "dim_producto": product_dimension(products),
        "dim_restaurante": restaurant_dimension(restaurants),
        "fact_pedidos": order_facts(food_orders, grain, skip_missing=skip_missing,
                                    unique_ids=unique_ids),
    }


# -- reference SQL for the dimensions (DuckDB dialect) --------------------------

_TIME_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(order_date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS ts
  FROM food_orders)
"""

DIM_TIME_DATE_SQL = _TIME_SQL + """
SELECT DISTINCT CAST(ts AS DATE) AS fecha, CAST(year(ts) AS INTEGER) AS anio,
       CAST(month(ts) AS INTEGER) AS mes, CAST(day(ts) AS INTEGER) AS dia
FROM t WHERE ts IS NOT NULL ORDER BY fecha
"""

DIM_TIME_TIMESTAMP_SQL = _TIME_SQL + """
SELECT DISTINCT ts AS fecha, CAST(year(ts) AS INTEGER) AS anio,
       CAST(month(ts) AS INTEGER) AS mes, CAST(day(ts) AS INTEGER) AS dia
FROM t WHERE ts IS NOT NULL ORDER BY fecha
"""

DIM_PRODUCT_SQL = r"""
SELECT * FROM (
  SELECT id AS producto_id, name AS nombre,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS price,
         menu_id
  FROM products)
WHERE producto_id IS NOT NULL AND nombre IS NOT NULL AND price IS NOT NULL AND menu_id IS NOT NULL
"""

DIM_RESTAURANT_SQL = """
SELECT id AS restaurante_id, name AS nombre, address FROM restaurants
WHERE id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL
"""
