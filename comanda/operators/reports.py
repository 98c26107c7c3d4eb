"""Sales reports over the star schema.

Every report sums money exactly (decimal) and converts the sum to double at the
end, so results do not depend on row order. Ties in ranked reports are broken
by the group key, so the order is total.

Scale notes
-----------
* Reports that join a dimension aggregate the fact by the dimension key first
  (map-side partial aggregation, then one shuffle of one row per key), and
  only then join. The hot keys of the fact (one restaurant holds about a tenth
  of all orders) never reach a join or a single task.
* Windows without a partition key (month-over-month growth) run over one row
  per month, a size bounded by the time span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators.joins import materialise
from comanda.operators.star import FACT_CTE_SQL

# Exact accumulator for money sums: wide enough for any realistic total.
SUM_TYPE = T.DecimalType(38, 2)


def _exact_sum(c: str = "total"):
    return F.sum(F.col(c).cast(SUM_TYPE))


def _as_double(c: str, name: str):
    return F.col(c).cast("double").alias(name)


def _require_instant(fact: DataFrame) -> None:
    t = fact.schema["fecha"].dataType
    if not isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        raise ValueError("this report needs a timestamp-grain fact (fecha is a date: every hour would be 0)")


def chronological(df: DataFrame, *keys: str) -> DataFrame:
    """A global ascending sort on time keys (range-partitioned, then sorted)."""
    return df.orderBy(*keys)


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Consumption trend: (anio, mes, total_ventas, num_pedidos) by anio, mes.

    Computed from fecha directly. Joining ``dim_tiempo`` gives the same rows,
    because the time dimension holds every fact time; skipping the join avoids
    a fact-sized join at timestamp grain.
    """
    return monthly_totals(fact).orderBy("anio", "mes")


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Unsorted monthly totals; the input of the growth report."""
    agg = (fact.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
           .agg(_exact_sum().alias("_ventas"), F.count("pedido_id").alias("num_pedidos")))
    return agg.select("anio", "mes", _as_double("_ventas", "total_ventas"), "num_pedidos")


def with_previous_sales(monthly: DataFrame) -> DataFrame:
    """ventas_previas: total_ventas of the preceding month present (across years)."""
    w = Window.orderBy("anio", "mes")
    return monthly.withColumn("ventas_previas", F.lag("total_ventas").over(w))


def growth(current: str = "total_ventas", previous: str = "ventas_previas"):
    """(current - previous) / previous as a fraction; NULL when previous is NULL or 0."""
    prev = F.col(previous)
    return F.when(prev != 0, (F.col(current) - prev) / prev)


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous month that has orders.

    Gaps are not filled. The window runs over the unsorted monthly aggregate
    (one row per month); the result is sorted last.
    """
    monthly = with_previous_sales(monthly_totals(fact))
    return (monthly.select("anio", "mes", "total_ventas", "ventas_previas",
                           growth().alias("crecimiento"))
            .orderBy("anio", "mes"))


def _per_key(fact: DataFrame, key: str) -> DataFrame:
    """Partial totals per dimension key: one row per key, built map-side first."""
    return (fact.groupBy(key)
            .agg(_exact_sum().alias("_ventas"), F.count("pedido_id").alias("_pedidos")))


def _by_name(per_key: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    joined = per_key.join(dim.select(key, "nombre"), key, "inner")
    agg = joined.groupBy("nombre").agg(F.sum("_ventas").alias("_ventas"),
                                       F.sum("_pedidos").alias("num_pedidos"))
    return (agg.select("nombre", _as_double("_ventas", "total_ventas"), "num_pedidos")
            .orderBy(F.desc("total_ventas"), F.asc("nombre")))


def sales_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales per product name, largest first; products sharing a name merge.

    Orders whose product has no dimension row drop out; a product id with two
    dimension rows counts its orders twice, exactly as a row-level join would.
    """
    return _by_name(_per_key(fact, "producto_id"), dim_product, "producto_id")


def sales_by_restaurant(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Sales per restaurant name, largest first; restaurants sharing a name merge."""
    return _by_name(_per_key(fact, "restaurante_id"), dim_restaurant, "restaurante_id")


def user_totals(fact: DataFrame) -> DataFrame:
    """Per user_id (exact text): pedidos_realizados, exact spend ``_gastado``."""
    return fact.groupBy("user_id").agg(F.count("pedido_id").alias("pedidos_realizados"),
                                       _exact_sum().alias("_gastado"))


def user_frequency(fact: DataFrame) -> DataFrame:
    """Order count and spend per user, most frequent first, then by user_id."""
    return (user_totals(fact)
            .select("user_id", "pedidos_realizados", _as_double("_gastado", "total_gastado"))
            .orderBy(F.desc("pedidos_realizados"), F.asc("user_id")))


def top_users(fact: DataFrame, n: int = 100) -> DataFrame:
    """The n users with most orders, then most spend, then user_id; rank 1..n.

    The limit is the feature: Spark keeps a per-partition top-n and merges
    them, so no task ever holds more than n candidates per partition.
    """
    keys = [F.desc("pedidos_realizados"), F.desc("_gastado"), F.asc("user_id")]
    top = user_totals(fact).orderBy(*keys).limit(n)
    ranked = top.withColumn("rango", F.row_number().over(Window.orderBy(*keys)))
    return (ranked.select("user_id", "pedidos_realizados",
                          _as_double("_gastado", "total_gastado"), "rango")
            .orderBy("rango"))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Sales per fecha in date order: per calendar day at date grain, per
    distinct instant at timestamp grain."""
    agg = fact.groupBy("fecha").agg(_exact_sum().alias("_ventas"),
                                    F.count("pedido_id").alias("num_pedidos"))
    return (agg.select("fecha", _as_double("_ventas", "total_ventas"), "num_pedidos")
            .orderBy("fecha"))


def peak_hours(fact: DataFrame) -> DataFrame:
    """Sales per hour of day pooled over all days, highest revenue first."""
    _require_instant(fact)
    agg = (fact.groupBy(F.hour("fecha").alias("hora"))
           .agg(_exact_sum().alias("_ventas"), F.count("pedido_id").alias("num_pedidos")))
    return (agg.select("hora", _as_double("_ventas", "total_ventas"), "num_pedidos")
            .orderBy(F.desc("total_ventas"), F.asc("hora")))


def restaurant_monthly_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month growth per restaurant id against its own previous month.

    The fact is aggregated to one row per (restaurant, month) before the
    window, so the window partitions hold at most one row per month whatever
    the restaurant's share of orders.
    """
    monthly = (fact.groupBy("restaurante_id", F.year("fecha").alias("anio"),
                            F.month("fecha").alias("mes"))
               .agg(_exact_sum().alias("_ventas")))
    w = Window.partitionBy("restaurante_id").orderBy("anio", "mes")
    out = (monthly.select("restaurante_id", "anio", "mes", _as_double("_ventas", "total_ventas"))
           .withColumn("ventas_previas", F.lag("total_ventas").over(w)))
    return (out.select("restaurante_id", "anio", "mes", "total_ventas", "ventas_previas",
                       growth().alias("crecimiento"))
            .orderBy("restaurante_id", "anio", "mes"))


def approx_distinct_users_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user_id per month (HyperLogLog++, relative sd ``rsd``).

    Repeated rows cannot change a distinct count, so the input need not be
    de-duplicated: pass complete orders and skip the fact's repeat shuffle.
    Sketches merge map-side; the shuffle carries one sketch per month and task.
    """
    return (fact.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("usuarios"))
            .orderBy("anio", "mes"))


RECONCILED_REPORTS = ["sales_by_month", "sales_by_product", "sales_by_restaurant",
                      "user_frequency", "daily_sales", "peak_hours"]


# Grouping columns of each reconciled report (all read from one pass).
_RECONCILED_KEYS = {
    "sales_by_month": ["anio", "mes"],
    "sales_by_product": ["producto_id"],
    "sales_by_restaurant": ["restaurante_id"],
    "user_frequency": ["user_id"],
    "daily_sales": ["dia"],
    "peak_hours": ["hora"],
}


def report_reconciliation(fact: DataFrame, dim_product: DataFrame,
                          dim_restaurant: DataFrame) -> DataFrame:
    """Does each report add up to the fact's total sales and order count?

    ``fact`` is the timestamp-grain fact (the daily report uses its dates). One
    pass over the fact computes every report's partial totals together - one
    grouping set per report key plus the grand total - so the fact is read and
    de-duplicated once, and the shuffle carries only partial sums. The two
    dimension reports then join their (small) per-key totals with the
    dimension and regroup by name, exactly as the reports do. Report sales are
    re-read as exact cents before summing (each report row is a two-decimal
    amount stored as double), so a report that loses or multiplies no order
    matches the fact to the cent.
    """
    keyed = fact.select(
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "producto_id",
        "restaurante_id", "user_id", F.col("fecha").cast("date").alias("dia"),
        F.hour("fecha").alias("hora"), "total", "pedido_id")
    cols = ["anio", "mes", "producto_id", "restaurante_id", "user_id", "dia", "hora"]
    sets = list(_RECONCILED_KEYS.values()) + [[]]
    flags = {name: keys[0] for name, keys in _RECONCILED_KEYS.items()}
    partial = keyed.groupingSets(sets, *cols).agg(
        _exact_sum().alias("_ventas"), F.count("pedido_id").alias("_n"),
        *[F.grouping(c).alias(f"_g_{c}") for c in flags.values()])
    # A few rows per month, product, restaurant, user, day and hour: stored once.
    partial = materialise(partial)

    def rows_of(name: str) -> DataFrame:
        return partial.where(F.col(f"_g_{flags[name]}") == 0)

    def by_name(name: str, key: str, dim: DataFrame) -> DataFrame:
        joined = rows_of(name).select(key, "_ventas", "_n").join(dim.select(key, "nombre"), key)
        return joined.groupBy("nombre").agg(F.sum("_ventas").alias("_ventas"),
                                            F.sum("_n").alias("_n"))

    report_rows = {
        "sales_by_month": rows_of("sales_by_month"),
        "sales_by_product": by_name("sales_by_product", "producto_id", dim_product),
        "sales_by_restaurant": by_name("sales_by_restaurant", "restaurante_id", dim_restaurant),
        "user_frequency": rows_of("user_frequency"),
        "daily_sales": rows_of("daily_sales"),
        "peak_hours": rows_of("peak_hours"),
    }
    cents = F.round(F.col("_ventas").cast("double"), 2).cast(SUM_TYPE)
    totals = None
    for name in RECONCILED_REPORTS:
        part = report_rows[name].agg(F.lit(name).alias("report_name"),
                                     F.sum(cents).alias("_ventas"),
                                     F.sum("_n").cast("bigint").alias("num_pedidos"))
        totals = part if totals is None else totals.unionByName(part)
    grand = partial.where(sum(F.col(f"_g_{c}") for c in flags.values()) == len(flags)).select(
        F.lit(None).cast("string").alias("report_name"), F.col("_ventas").cast(SUM_TYPE),
        F.col("_n").cast("bigint").alias("num_pedidos"))
    rows = grand.unionByName(totals)
    # Seven rows: spread the fact's totals over the report rows with a window.
    everything = Window.partitionBy()
    is_fact = F.col("report_name").isNull()
    rows = rows.select(
        "*",
        F.max(F.when(is_fact, F.col("_ventas"))).over(everything).alias("_fact"),
        F.max(F.when(is_fact, F.col("num_pedidos"))).over(everything).alias("fact_count"),
    ).where(~is_fact)
    return rows.select(
        "report_name",
        _as_double("_ventas", "total_ventas"),
        F.coalesce("num_pedidos", F.lit(0)).cast("bigint").alias("num_pedidos"),
        _as_double("_fact", "fact_total"),
        F.coalesce("fact_count", F.lit(0)).cast("bigint").alias("fact_count"),
        ((F.coalesce(F.col("_ventas"), F.lit(0)) == F.coalesce(F.col("_fact"), F.lit(0)))
         & (F.coalesce(F.col("num_pedidos"), F.lit(0))
            == F.coalesce(F.col("fact_count"), F.lit(0)))).alias("matches"),
    ).orderBy("report_name")


# ---------------------------------------------------------------------------
# Reference SQL: the same reports stated over the raw tables, for tests.
# ---------------------------------------------------------------------------

SALES_BY_MONTH_SQL = "WITH " + FACT_CTE_SQL + """
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(SUM(total) AS DOUBLE) AS total_ventas, COUNT(pedido_id) AS num_pedidos
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_GROWTH_SQL = "WITH " + FACT_CTE_SQL + """,
m AS (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
             CAST(SUM(total) AS DOUBLE) AS total_ventas FROM fact GROUP BY 1, 2),
l AS (SELECT anio, mes, total_ventas, LAG(total_ventas) OVER (ORDER BY anio, mes) AS ventas_previas FROM m)
SELECT anio, mes, total_ventas, ventas_previas,
       (total_ventas - ventas_previas) / NULLIF(ventas_previas, 0) AS crecimiento
FROM l ORDER BY anio, mes
"""

SALES_BY_PRODUCT_SQL = "WITH " + FACT_CTE_SQL + """,
dim AS (SELECT id AS producto_id, name AS nombre FROM products
        WHERE id IS NOT NULL AND name IS NOT NULL AND menu_id IS NOT NULL
          AND regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
          AND TRY_CAST(trim(price) AS DECIMAL(10,2)) IS NOT NULL)
SELECT d.nombre, CAST(SUM(f.total) AS DOUBLE) AS total_ventas, COUNT(f.pedido_id) AS num_pedidos
FROM fact f JOIN dim d ON f.producto_id = d.producto_id
GROUP BY d.nombre ORDER BY total_ventas DESC, nombre
"""

SALES_BY_RESTAURANT_SQL = "WITH " + FACT_CTE_SQL + """,
dim AS (SELECT id AS restaurante_id, name AS nombre FROM restaurants
        WHERE id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL)
SELECT d.nombre, CAST(SUM(f.total) AS DOUBLE) AS total_ventas, COUNT(f.pedido_id) AS num_pedidos
FROM fact f JOIN dim d ON f.restaurante_id = d.restaurante_id
GROUP BY d.nombre ORDER BY total_ventas DESC, nombre
"""

USER_FREQUENCY_SQL = "WITH " + FACT_CTE_SQL + """
SELECT user_id, COUNT(pedido_id) AS pedidos_realizados, CAST(SUM(total) AS DOUBLE) AS total_gastado
FROM fact GROUP BY user_id ORDER BY pedidos_realizados DESC, user_id
"""

TOP_USERS_SQL = "WITH " + FACT_CTE_SQL + """,
u AS (SELECT user_id, COUNT(pedido_id) AS pedidos_realizados, SUM(total) AS gastado
      FROM fact GROUP BY user_id),
r AS (SELECT user_id, pedidos_realizados, CAST(gastado AS DOUBLE) AS total_gastado,
             CAST(ROW_NUMBER() OVER (ORDER BY pedidos_realizados DESC, gastado DESC, user_id) AS INTEGER) AS rango
      FROM u)
SELECT * FROM r WHERE rango <= 100 ORDER BY rango
"""

DAILY_SALES_SQL = "WITH " + FACT_CTE_SQL + """
SELECT CAST(fecha AS DATE) AS fecha, CAST(SUM(total) AS DOUBLE) AS total_ventas,
       COUNT(pedido_id) AS num_pedidos
FROM fact GROUP BY 1 ORDER BY 1
"""

DAILY_SALES_BY_INSTANT_SQL = "WITH " + FACT_CTE_SQL + """
SELECT fecha, CAST(SUM(total) AS DOUBLE) AS total_ventas, COUNT(pedido_id) AS num_pedidos
FROM fact GROUP BY 1 ORDER BY 1
"""

PEAK_HOURS_SQL = "WITH " + FACT_CTE_SQL + """
SELECT CAST(hour(fecha) AS INTEGER) AS hora, CAST(SUM(total) AS DOUBLE) AS total_ventas,
       COUNT(pedido_id) AS num_pedidos
FROM fact GROUP BY 1 ORDER BY total_ventas DESC, hora
"""

RESTAURANT_MONTHLY_GROWTH_SQL = "WITH " + FACT_CTE_SQL + """,
m AS (SELECT restaurante_id, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
             CAST(SUM(total) AS DOUBLE) AS total_ventas FROM fact GROUP BY 1, 2, 3),
l AS (SELECT *, LAG(total_ventas) OVER (PARTITION BY restaurante_id ORDER BY anio, mes) AS ventas_previas FROM m)
SELECT restaurante_id, anio, mes, total_ventas, ventas_previas,
       (total_ventas - ventas_previas) / NULLIF(ventas_previas, 0) AS crecimiento
FROM l ORDER BY restaurante_id, anio, mes
"""

REPORT_RECONCILIATION_SQL = "WITH " + FACT_CTE_SQL + """,
dp AS (SELECT id AS producto_id, name AS nombre FROM products
       WHERE id IS NOT NULL AND name IS NOT NULL AND menu_id IS NOT NULL
         AND regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         AND TRY_CAST(trim(price) AS DECIMAL(10,2)) IS NOT NULL),
dr AS (SELECT id AS restaurante_id, name AS nombre FROM restaurants
       WHERE id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL),
t AS (SELECT SUM(total) AS s, COUNT(*) AS c FROM fact),
r AS (
  SELECT 'sales_by_month' AS report_name, SUM(total) AS s, COUNT(*) AS c FROM fact
  UNION ALL SELECT 'sales_by_product', SUM(f.total), COUNT(*) FROM fact f JOIN dp USING (producto_id)
  UNION ALL SELECT 'sales_by_restaurant', SUM(f.total), COUNT(*) FROM fact f JOIN dr USING (restaurante_id)
  UNION ALL SELECT 'user_frequency', SUM(total), COUNT(*) FROM fact
  UNION ALL SELECT 'daily_sales', SUM(total), COUNT(*) FROM fact
  UNION ALL SELECT 'peak_hours', SUM(total), COUNT(*) FROM fact)
SELECT r.report_name, CAST(r.s AS DOUBLE) AS total_ventas, r.c AS num_pedidos,
       CAST(t.s AS DOUBLE) AS fact_total, t.c AS fact_count,
       (r.s = t.s AND r.c = t.c) AS matches
FROM r, t ORDER BY report_name
"""
