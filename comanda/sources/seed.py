"""The operational schema's fixed starter rows.

These literal rows are part of the store's definition: three restaurants,
three menus, six products, three reservations and three orders, ids counting
from 1 in insertion order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from comanda import schemas

# Starter rows of the operational store, in insertion order.
SEED_RESTAURANTS = [
    (1, "La Parrilla", "Av. Central 123", "owner01", True, 15),
    (2, "Pizza Express", "Calle 45 #67", "owner02", True, 12),
    (3, "Sushi House", "Blvd. Mar 456", "owner03", False, 8),
]
SEED_MENUS = [
    (1, 1, "Menú Principal"),
    (2, 2, "Menú Italiano"),
    (3, 3, "Menú Japonés"),
]
SEED_PRODUCTS = [
    (1, 1, "Carne Asada", Decimal("150.00")),
    (2, 1, "Ensalada", Decimal("50.00")),
    (3, 2, "Pizza Margarita", Decimal("120.00")),
    (4, 2, "Lasaña", Decimal("130.00")),
    (5, 3, "Sushi Roll", Decimal("90.00")),
    (6, 3, "Tempura", Decimal("80.00")),
]
SEED_RESERVATIONS = [
    (1, "user01", 1, dt.datetime(2025, 6, 25, 19, 0), "confirmada"),
    (2, "user02", 2, dt.datetime(2025, 6, 26, 20, 0), "cancelada"),
    (3, "user03", 3, dt.datetime(2025, 6, 27, 18, 30), "confirmada"),
]
SEED_ORDERS = [
    (1, "user01", 1, 1, Decimal("200.00"), "pendiente", True, dt.datetime(2025, 6, 25, 12, 0)),
    (2, "user02", 2, 3, Decimal("120.00"), "listo", False, dt.datetime(2025, 6, 26, 18, 30)),
    (3, "user03", 3, 5, Decimal("170.00"), "entregado", True, dt.datetime(2025, 6, 27, 9, 15)),
]


def seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The starter rows as typed DataFrames, keyed by store table name."""
    return {
        "restaurants": spark.createDataFrame(SEED_RESTAURANTS, schemas.RESTAURANTS),
        "menus": spark.createDataFrame(SEED_MENUS, schemas.MENUS),
        "products": spark.createDataFrame(SEED_PRODUCTS, schemas.TYPED_PRODUCTS),
        "reservations": spark.createDataFrame(SEED_RESERVATIONS, schemas.RESERVATIONS),
        "orders": spark.createDataFrame(SEED_ORDERS, schemas.TYPED_ORDERS),
    }
