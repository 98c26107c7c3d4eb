"""Declared shape of the operational store and of the star schema.

The operational store declares every column required, every ``id`` a serial
primary key, five cascading foreign keys, two status lists and text limits.
Spark file tables enforce none of that, so :mod:`comanda.operators.integrity`
checks these declarations as whole-table operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# Extract layout: what a nightly dump of the relational store delivers.
# Money and order times are still text there.
RESTAURANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("owner_id", T.StringType()),
    T.StructField("is_available", T.BooleanType()),
    T.StructField("table_quantity", T.IntegerType()),
])
MENUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("menu_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
])
RESERVATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("reservation_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])
FOOD_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total_price", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("pick_in_site", T.BooleanType()),
    T.StructField("order_date", T.StringType()),
])
ORDER_UPDATES = T.StructType(
    FOOD_ORDERS.fields + [T.StructField("changed_at", T.TimestampNTZType())]
)

# Typed order rows, after total_price and order_date have been read.
TYPED_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total_price", MONEY),
    T.StructField("order_status", T.StringType()),
    T.StructField("pick_in_site", T.BooleanType()),
    T.StructField("order_date", T.TimestampNTZType()),
])

TYPED_PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("menu_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

OPERATIONAL = {
    "restaurants": RESTAURANTS,
    "menus": MENUS,
    "products": PRODUCTS,
    "reservations": RESERVATIONS,
    "food_orders": FOOD_ORDERS,
}
# Parents before children: the order in which tables are loaded.
LOAD_ORDER = ["restaurants", "menus", "products", "reservations", "food_orders"]

# Declared column types of the store; the casts a staged (all-text) table needs.
DECLARED_TYPES = {
    "restaurants": {"id": "bigint", "is_available": "boolean", "table_quantity": "int"},
    "menus": {"id": "bigint", "restaurant_id": "bigint"},
    "products": {"id": "bigint", "menu_id": "bigint", "price": "decimal(10,2)"},
    "reservations": {"id": "bigint", "restaurant_id": "bigint",
                     "reservation_time": "timestamp_ntz"},
    "food_orders": {"id": "bigint", "restaurant_id": "bigint", "product_id": "bigint",
                    "total_price": "decimal(10,2)", "pick_in_site": "boolean",
                    "order_date": "timestamp_ntz"},
}

# Foreign keys: (child table, child column, parent table). Parent key is its id.
FOREIGN_KEYS = [
    ("menus", "restaurant_id", "restaurants"),
    ("products", "menu_id", "menus"),
    ("reservations", "restaurant_id", "restaurants"),
    ("food_orders", "restaurant_id", "restaurants"),
    ("food_orders", "product_id", "products"),
]

# Allowed status values (CHECK lists of the store; compared as exact text).
RESERVATION_STATUSES = ["confirmada", "cancelada"]
ORDER_STATUSES = ["pendiente", "preparando", "listo", "entregado"]
DOMAINS = [
    ("reservations", "status", RESERVATION_STATUSES),
    ("food_orders", "order_status", ORDER_STATUSES),
]

# Declared VARCHAR limits, in code points: (table, column, limit).
TEXT_LIMITS = [
    ("restaurants", "name", 100),
    ("restaurants", "owner_id", 255),
    ("menus", "name", 255),
    ("products", "name", 100),
    ("reservations", "user_id", 255),
    ("reservations", "status", 50),
    ("food_orders", "user_id", 255),
    ("food_orders", "order_status", 50),
]

# Text columns that must read as their declared type: (table, column, kind).
TYPED_TEXT = [
    ("products", "price", "money"),
    ("food_orders", "total_price", "money"),
    ("food_orders", "order_date", "time"),
]

# Column defaults of the store, used when an insert omits the column.
# CURRENT_TIME stands for the time of the insert.
CURRENT_TIME = "current time"
DEFAULTS = {
    "restaurants": {"is_available": True, "table_quantity": 10},
    "food_orders": {"pick_in_site": False, "order_date": CURRENT_TIME},
}

# Star schema as the warehouse DDL declares it (keys as text, money as double).
DECLARED_STAR = {
    "dim_tiempo": [("fecha", "date"), ("anio", "int"), ("mes", "int"), ("dia", "int")],
    "dim_producto": [("producto_id", "string"), ("nombre", "string"),
                     ("price", "double"), ("menu_id", "string")],
    "dim_restaurante": [("restaurante_id", "string"), ("nombre", "string"),
                        ("address", "string")],
    "fact_pedidos": [("pedido_id", "string"), ("user_id", "string"),
                     ("restaurante_id", "string"), ("producto_id", "string"),
                     ("fecha", "date"), ("total", "double")],
}
STAR_TABLES = list(DECLARED_STAR)
