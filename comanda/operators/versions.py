"""Order versions: applying the order change feed to the order table.

A change row is a full new version of an order with the time it was recorded
(``changed_at``). The current version of an order is its latest change, or its
original row when it never changed; original rows count as older than any
change. Exact repeated rows are one version, and the result does not depend on
the order in which changes arrive or on how they are split into batches:
"latest wins" is a max over (is_change, changed_at, values), which is
associative, commutative and idempotent, so applying a change twice or late
changes nothing.

The max is an ordinary aggregate, so Spark computes it map-side before the
shuffle by order id; order ids are unique, so there is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.parsing import parse_money, parse_time

VALUE_COLUMNS = ["user_id", "restaurant_id", "product_id", "total_price", "order_status",
                 "pick_in_site", "order_date"]
ORDER_COLUMNS = ["id", *VALUE_COLUMNS]


def typed(df: DataFrame) -> DataFrame:
    """Money and order time read from text (other columns unchanged)."""
    out = df
    if dict(df.dtypes).get("total_price") == "string":
        out = out.withColumn("total_price", parse_money("total_price"))
    if dict(df.dtypes).get("order_date") == "string":
        out = out.withColumn("order_date", parse_time("order_date"))
    return out


def as_candidates(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Original rows (not a change) and distinct change rows with a known id."""
    base = orders.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                         F.lit(0).alias("_is_change"))
    ch = (changes.where(F.col("id").isNotNull()).select(*ORDER_COLUMNS, "changed_at").distinct()
          .withColumn("_is_change", F.lit(1)))
    return base.unionByName(ch)


def _version_key(cols: list[str]) -> Column:
    return F.struct(F.col("_is_change"), F.col("changed_at"), *[F.col(c) for c in cols])


def latest(candidates: DataFrame, count_changes: bool = False,
           keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per id: the candidate with the greatest (is_change, changed_at).

    ``candidates`` has the order columns, ``changed_at`` and ``_is_change``.
    With ``count_changes``, adds ``changes``: the number of change rows per id
    (pass distinct change rows to count distinct changes). ``keys`` may add
    columns that are functions of the id (such as a storage bucket), so a
    partitioning by them serves the aggregation without another shuffle.
    """
    aggs = [F.max(_version_key(VALUE_COLUMNS)).alias("_v")]
    if count_changes:
        aggs.append(F.sum("_is_change").cast("int").alias("changes"))
    out = candidates.groupBy(*keys).agg(*aggs)
    extra = [F.col(k) for k in keys if k != "id"]
    cols = [F.col("id")] + extra + [F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS] + \
        [F.col("_v.changed_at").alias("changed_at"), F.col("_v._is_change").alias("_is_change")]
    if count_changes:
        cols.append(F.col("changes"))
    return out.select(*cols)


def latest_order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Typed current version of every order id, with its number of distinct changes.

    Values are read before versions are compared, so two different change rows
    recorded at the same instant (which the feed should not hold) resolve the
    same way here and in the stored state: by their typed values, NULL lowest.
    """
    cur = latest(typed(as_candidates(orders, changes)), count_changes=True)
    return cur.select(*ORDER_COLUMNS, "changed_at", "changes")


def complete(df: DataFrame) -> Column:
    """The fact rule on a typed version: every fact column present."""
    cols = ["id", "user_id", "restaurant_id", "product_id", "order_date", "total_price"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def facts_of(versions: DataFrame, grain: str = "date") -> DataFrame:
    """``fact_pedidos`` rows of typed current versions (incomplete ones leave)."""
    fecha = F.col("order_date").cast("date") if grain == "date" else F.col("order_date")
    return versions.where(complete(versions)).select(
        F.col("id").alias("pedido_id"), "user_id",
        F.col("restaurant_id").alias("restaurante_id"),
        F.col("product_id").alias("producto_id"),
        fecha.alias("fecha"), F.col("total_price").alias("total"))


# -- reference SQL (DuckDB dialect) ---------------------------------------------------

_LATEST_SQL = r"""
WITH ch AS (SELECT DISTINCT * FROM order_updates WHERE id IS NOT NULL),
cnt AS (SELECT id, COUNT(*) AS c FROM ch GROUP BY id),
raw AS (
  SELECT id, user_id, restaurant_id, product_id, total_price, order_status, pick_in_site,
         order_date, CAST(NULL AS TIMESTAMP) AS changed_at, 0 AS src FROM food_orders
  UNION ALL
  SELECT id, user_id, restaurant_id, product_id, total_price, order_status, pick_in_site,
         order_date, changed_at, 1 AS src FROM ch),
cand AS (
  SELECT id, user_id, restaurant_id, product_id,
    CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(total_price) AS DECIMAL(10,2)) END AS total_price,
    order_status, pick_in_site,
    CASE WHEN regexp_full_match(trim(order_date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date,
    changed_at, src
  FROM raw),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY id
    ORDER BY src DESC, changed_at DESC NULLS LAST, user_id DESC NULLS LAST,
             restaurant_id DESC NULLS LAST, product_id DESC NULLS LAST,
             total_price DESC NULLS LAST, order_status DESC NULLS LAST,
             pick_in_site DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM cand),
cur AS (
  SELECT r.id, user_id, restaurant_id, product_id, total_price, order_status, pick_in_site,
         order_date, changed_at, CAST(COALESCE(c.c, 0) AS INTEGER) AS changes
  FROM ranked r LEFT JOIN cnt c ON r.id = c.id WHERE rn = 1)
"""

LATEST_ORDER_VERSIONS_SQL = _LATEST_SQL + "SELECT * FROM cur"

CURRENT_FACT_SQL = _LATEST_SQL + """
SELECT id AS pedido_id, user_id, restaurant_id AS restaurante_id, product_id AS producto_id,
       CAST(order_date AS DATE) AS fecha, total_price AS total
FROM cur
WHERE id IS NOT NULL AND user_id IS NOT NULL AND restaurant_id IS NOT NULL
  AND product_id IS NOT NULL AND order_date IS NOT NULL AND total_price IS NOT NULL
"""

CURRENT_MONTHLY_SALES_SQL = _LATEST_SQL + """
SELECT CAST(year(order_date) AS INTEGER) AS anio, CAST(month(order_date) AS INTEGER) AS mes,
       CAST(SUM(total_price) AS DOUBLE) AS total_ventas, COUNT(*) AS num_pedidos
FROM cur
WHERE id IS NOT NULL AND user_id IS NOT NULL AND restaurant_id IS NOT NULL
  AND product_id IS NOT NULL AND order_date IS NOT NULL AND total_price IS NOT NULL
GROUP BY 1, 2
"""
