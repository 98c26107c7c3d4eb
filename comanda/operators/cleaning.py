"""Casting staged rows to their declared types and dropping incomplete rows.

Every cast here is "try" style: a value that cannot be read becomes NULL and the
job carries on, whatever the session's ANSI mode. Money and order times use the
stricter text readers of :mod:`comanda.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.parsing import parse_money, parse_time
from comanda.schemas import MONEY


def cast_expr(c: Column, source: T.DataType, target: str | T.DataType) -> Column:
    """A column cast to ``target`` that never fails.

    Text headed for decimal or timestamp goes through the strict readers; text
    headed for date reads a time and keeps its calendar date. Typed input that
    already has a usable type is cast directly.
    """
    target_t = T.DataType.fromDDL(target) if isinstance(target, str) else target
    is_text = isinstance(source, T.StringType)
    if isinstance(target_t, T.DecimalType) and is_text:
        return parse_money(c, target_t)
    if isinstance(target_t, T.TimestampNTZType) and is_text:
        return parse_time(c)
    if isinstance(target_t, T.DateType) and is_text:
        return parse_time(c).cast("date")
    if isinstance(target_t, T.BooleanType) and is_text:
        # The store's CSV export writes booleans as t / f.
        t = F.lower(F.trim(c))
        return (F.when(t.isin("t", "true", "1", "yes", "y"), F.lit(True))
                .when(t.isin("f", "false", "0", "no", "n"), F.lit(False)))
    if isinstance(target_t, (T.LongType, T.IntegerType)) and is_text:
        return F.trim(c).try_cast(target_t)
    if isinstance(target_t, T.DateType) and isinstance(source, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("date")
    if isinstance(target_t, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        # Keep the wall-clock reading; the store has no zones.
        return F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return c.try_cast(target_t)


def cast_columns(df: DataFrame, types: dict[str, str | T.DataType],
                 skip_missing: bool = False) -> DataFrame:
    """Cast columns in place.

    A column named in ``types`` but absent from ``df`` is an error, unless
    ``skip_missing`` is set, in which case it is left out (the date-grain build
    tolerates absent columns, the timestamp-grain build does not).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in types if c not in fields]
    if missing and not skip_missing:
        raise ValueError(f"columns to cast are missing from the input: {missing}")
    exprs = {c: cast_expr(F.col(c), fields[c], t).alias(c) for c, t in types.items() if c in fields}
    return df.withColumns(exprs) if exprs else df


def with_absent(df: DataFrame, columns) -> DataFrame:
    """``df`` with every one of ``columns`` that it lacks as NULL text."""
    return df.withColumns({c: F.lit(None).cast("string") for c in columns if c not in df.columns})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row if any of its (projected) columns is NULL or NaN.

    Apply after a projection, so nulls in columns that were not selected never
    cost a row. Empty text is a value and is kept.
    """
    return df.dropna(how="any")


ORDER_TYPES = {"total_price": MONEY, "order_date": T.TimestampNTZType()}


def clean_orders(food_orders: DataFrame) -> DataFrame:
    """Staged order rows with money and time read; nothing dropped, nothing fails.

    Repeated rows stay repeated; user_id and order_status keep their case and
    blanks; every other column passes through.
    """
    return cast_columns(food_orders, ORDER_TYPES)


# Reference SQL (DuckDB dialect) for clean_orders over the raw table.
CLEAN_ORDERS_SQL = r"""
SELECT id, user_id, restaurant_id, product_id,
  CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(trim(total_price) AS DECIMAL(10,2)) END AS total_price,
  order_status, pick_in_site,
  CASE WHEN regexp_full_match(trim(order_date),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?')
       THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date
FROM food_orders
"""
