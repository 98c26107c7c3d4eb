"""One entry point per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the operational extract, one Parquet table per name
(``restaurants``, ``menus``, ``products``, ``reservations``, ``food_orders``,
``order_updates``). Jobs that store tables, staged files or checkpoints write
them to a fresh folder under the session's checkpoint dir
(:mod:`comanda.plans.workspace`) and return what they stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators import (
    activity,
    audience,
    cube,
    customers,
    forecast,
    generate,
    integrity,
    past,
    reports,
    service,
    star,
    statements,
    versions,
)
from comanda.operators.cleaning import clean_orders
from comanda.plans import incremental, refresh, reload, validation, warehouse
from comanda.plans.search_sync import SearchIndex, ambiguous_products, search_documents
from comanda.plans.workspace import fresh_dir
from comanda.sources import catalog, jdbc
from comanda.sources.staging import read_staged_tables, stage_tables
from comanda.sources.store import ParquetStore
from comanda.sources.tables import as_text, read_operational, read_order_updates, read_table
from comanda.streaming import sessions
from comanda.streaming.state import OrderState
from comanda.streaming.upsert import table_stream, run_until_caught_up


def _fact(spark: SparkSession, source_dir: str, grain: str) -> DataFrame:
    return star.order_facts(read_table(spark, source_dir, "food_orders"), grain)


def _complete_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that pass the fact rule, repeats not yet removed."""
    orders = star.typed_orders(read_table(spark, source_dir, "food_orders"), "timestamp")
    return orders.select(
        F.col("id").alias("pedido_id"), "user_id",
        F.col("restaurant_id").alias("restaurante_id"),
        F.col("product_id").alias("producto_id"),
        F.col("order_date").alias("fecha"), F.col("total_price").alias("total"),
    ).dropna(how="any")


# -- reports ------------------------------------------------------------------

def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumption trend: sales and order count per calendar month, in time order."""
    return reports.sales_by_month(_fact(spark, source_dir, "date"))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth of sales against the previous month with orders."""
    return reports.monthly_growth(_fact(spark, source_dir, "date"))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and order count per product name, largest sales first."""
    dim = star.product_dimension(read_table(spark, source_dir, "products"))
    return reports.sales_by_product(_fact(spark, source_dir, "date"), dim)


def sales_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and order count per restaurant name, largest sales first."""
    dim = star.restaurant_dimension(read_table(spark, source_dir, "restaurants"))
    return reports.sales_by_restaurant(_fact(spark, source_dir, "date"), dim)


def user_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and spend per user, most frequent first."""
    return reports.user_frequency(_fact(spark, source_dir, "date"))


def top_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 users with most orders (then spend), ranked 1..100."""
    return reports.top_users(_fact(spark, source_dir, "date"), 100)


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and order count per calendar day, in date order."""
    return reports.daily_sales(_fact(spark, source_dir, "date"))


def daily_sales_by_instant(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report at timestamp grain: one row per order instant."""
    return reports.daily_sales(_fact(spark, source_dir, "timestamp"))


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and order count per hour of day over all days, highest revenue first."""
    return reports.peak_hours(_fact(spark, source_dir, "timestamp"))


def restaurant_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth per restaurant against its own previous month."""
    return reports.restaurant_monthly_growth(_fact(spark, source_dir, "date"))


def approx_distinct_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering users per month (HyperLogLog, within a few percent)."""
    return reports.approx_distinct_users_by_month(_complete_orders(spark, source_dir))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each report adds up to the fact's total sales and order count."""
    return reports.report_reconciliation(
        _fact(spark, source_dir, "timestamp"),
        star.product_dimension(read_table(spark, source_dir, "products")),
        star.restaurant_dimension(read_table(spark, source_dir, "restaurants")),
    )


# -- cleaning and star ---------------------------------------------------------

def clean_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with money and time read; unreadable values become NULL."""
    return clean_orders(read_table(spark, source_dir, "food_orders"))


def dim_time_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension at date grain: every distinct order date."""
    return star.time_dimension(read_table(spark, source_dir, "food_orders"), "date").orderBy("fecha")


def dim_time_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension at timestamp grain: every distinct order instant."""
    return star.time_dimension(read_table(spark, source_dir, "food_orders"),
                               "timestamp").orderBy("fecha")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: products with a name and a readable price."""
    return star.product_dimension(read_table(spark, source_dir, "products"))


def dim_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant dimension: restaurants with a name and an address."""
    return star.restaurant_dimension(read_table(spark, source_dir, "restaurants"))


# -- integrity ------------------------------------------------------------------------

def _operational(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_operational(spark, source_dir)


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every NULL in a required column of the five operational tables."""
    return integrity.null_violations(_operational(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids carried by more than one row, per operational table."""
    return integrity.duplicate_keys(_operational(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose foreign key names no existing parent."""
    return integrity.orphan_rows(_operational(spark, source_dir))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status values outside the declared lists."""
    return integrity.domain_violations(_operational(spark, source_dir))


def size_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text over its declared length and unreadable money or times."""
    return integrity.size_violations(_operational(spark, source_dir))


def validate_operational_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every rule in one job; store quarantine and clean copies of each table."""
    out_dir = fresh_dir(spark, "validation")
    result = validation.validate_and_quarantine(_operational(spark, source_dir), out_dir)
    return result.violations


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """A restaurants batch whose inserts omitted availability and table count."""
    batch = read_table(spark, source_dir, "restaurants").drop("is_available", "table_quantity")
    return integrity.apply_defaults(batch, "restaurants")


def append_with_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the id-less changes after the largest known order id, and append
    them to the stored order history; returns the appended rows."""
    orders = read_table(spark, source_dir, "food_orders")
    updates = read_order_updates(spark, source_dir)
    history = fresh_dir(spark, "order-history")
    (updates.where(F.col("id").isNotNull()).unionByName(orders, allowMissingColumns=True)
     .write.parquet(history))
    existing = spark.read.parquet(history).select("id")
    last = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = integrity.append_with_ids(existing, updates.where(F.col("id").isNull()))
    numbered.write.mode("append").parquet(history)
    return spark.read.parquet(history).where(F.col("id") > last)


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete unavailable restaurants with their dependants; store what remains."""
    before = _operational(spark, source_dir)
    keep = integrity.cascade_delete(before, F.col("is_available") == F.lit(False))
    out_dir = fresh_dir(spark, "after-delete")
    after = {}
    for name in schemas.LOAD_ORDER:
        path = f"{out_dir}/{name}"
        keep[name].write.mode("overwrite").parquet(path)
        after[name] = spark.read.parquet(path)
    return integrity.delete_summary(before, after)


# -- generation -------------------------------------------------------------------------
# Generated tables take their size from the given table, so the work grows with
# the data; the given rows never affect the generated values.

GENERATION_SEED = 42


def _rows(spark: SparkSession, source_dir: str, name: str) -> int:
    return read_table(spark, source_dir, name).count()


def generate_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random restaurants, as many as the given table holds."""
    n = _rows(spark, source_dir, "restaurants")
    return generate.generate_restaurants(spark, n, GENERATION_SEED)


def generate_menus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random menus on 50 restaurants, as many as the given table holds."""
    n = _rows(spark, source_dir, "menus")
    return generate.generate_menus(spark, n, 50, GENERATION_SEED)


def generate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random products on 200 menus, as many as the given table holds."""
    n = _rows(spark, source_dir, "products")
    return generate.generate_products(spark, n, 200, GENERATION_SEED)


def generate_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random reservations over 61 days, as many as the given table holds."""
    n = _rows(spark, source_dir, "reservations")
    return generate.generate_reservations(spark, n, 50, GENERATION_SEED)


def generate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random orders on generated restaurants, menus and products, as many as the given table holds."""
    n = _rows(spark, source_dir, "food_orders")
    restaurants = generate.generate_restaurants(spark, 50, GENERATION_SEED)
    menus = generate.generate_menus(spark, 200, 50, GENERATION_SEED)
    products = generate.generate_products(spark, 1000, 200, GENERATION_SEED)
    return generate.generate_orders(spark, n, restaurants, menus, products, GENERATION_SEED)


def assign_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-draw each order's product among its restaurant's products."""
    t = read_operational(spark, source_dir, ["food_orders", "menus", "products"])
    return generate.assign_products(t["food_orders"], t["menus"], t["products"], GENERATION_SEED)


def backfill_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random June 2025 midnights for every order, written to a new location."""
    out = fresh_dir(spark, "backfilled-orders")
    filled = generate.backfill_order_date(read_table(spark, source_dir, "food_orders"),
                                          "2025-06-01", 30, GENERATION_SEED)
    filled.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def random_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One product row drawn at random, repeatably."""
    return generate.random_rows(read_table(spark, source_dir, "products"), 1, GENERATION_SEED)


def products_of_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on any menu of restaurant 1."""
    t = read_operational(spark, source_dir, ["menus", "products"])
    return generate.products_of(t["products"], t["menus"], 1)


def menus_of_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menus of restaurant 1."""
    return generate.menus_of(read_table(spark, source_dir, "menus"), 1)


def reload_operational_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty a Parquet operational store and load generated rows, sized like the
    given tables."""
    sizes = {"restaurants": _rows(spark, source_dir, "restaurants"),
             "menus": _rows(spark, source_dir, "menus"),
             "products": _rows(spark, source_dir, "products"),
             "reservations": _rows(spark, source_dir, "reservations"),
             "orders": _rows(spark, source_dir, "food_orders")}
    store = ParquetStore(spark, fresh_dir(spark, "operational-store"))
    return reload.reload_operational_store(spark, store, sizes, GENERATION_SEED)


# -- storage, warehouse builds and the refresh ----------------------------------------------

def _job_db(purpose: str) -> str:
    return f"restaurant_db_{purpose}"


def warehouse_build_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly build at date grain from the extract (read as text, as staged)."""
    work = fresh_dir(spark, "warehouse-date")
    staged = {n: as_text(df) for n, df in _operational(spark, source_dir).items()}
    return warehouse.build_warehouse(spark, staged, _job_db("date"), f"{work}/exports", "date",
                                     db_location=f"{work}/warehouse.db")


def warehouse_build_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build at timestamp grain; exports trend, peak hours and growth."""
    work = fresh_dir(spark, "warehouse-timestamp")
    staged = {n: as_text(df) for n, df in _operational(spark, source_dir).items()}
    return warehouse.build_warehouse(spark, staged, _job_db("instant"), f"{work}/exports",
                                     "timestamp", db_location=f"{work}/warehouse.db")


def warehouse_build_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, quarantine, then build the date-grain star from passing rows."""
    work = fresh_dir(spark, "warehouse-validated")
    return warehouse.build_validated_warehouse(
        spark, _operational(spark, source_dir), _job_db("validated"), f"{work}/validation",
        f"{work}/exports", db_location=f"{work}/warehouse.db")


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the five tables (the given extract stands in for the store),
    stage them as CSV, create the warehouse and build it from the staged files."""
    work = fresh_dir(spark, "nightly-refresh")
    return refresh.refresh(spark, lambda s: _operational(s, source_dir), f"{work}/staging",
                           _job_db("refresh"), f"{work}/exports",
                           db_location=f"{work}/warehouse.db")


def staged_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all five tables as CSV and read them back; returns restaurants."""
    work = fresh_dir(spark, "staging")
    stage_tables(_operational(spark, source_dir), work)
    return read_staged_tables(spark, work)["restaurants"]


def extract_orders_from_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders into an embedded database, then extract them in parallel
    id ranges; the extract is stored as Parquet and returned."""
    url = jdbc.embedded_database_url(f"orders_{uuid.uuid4().hex[:10]}")
    jdbc.replace_table(read_table(spark, source_dir, "food_orders"), url, "food_orders")
    out = fresh_dir(spark, "orders-extract")
    jdbc.extract_table(spark, url, "food_orders", num_partitions=8).write.parquet(out)
    return spark.read.parquet(out)


def append_rows_to_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the five tables into empty database tables, parents first."""
    url = jdbc.embedded_database_url(f"store_{uuid.uuid4().hex[:10]}")
    tables = _operational(spark, source_dir)
    for name in schemas.LOAD_ORDER:
        jdbc.replace_table(tables[name].limit(0), url, name)
    jdbc.append_tables(tables, url, schemas.LOAD_ORDER)
    out = fresh_dir(spark, "store-counts")
    jdbc.table_counts(spark, url, schemas.LOAD_ORDER).write.parquet(out)
    return spark.read.parquet(out)


def publish_star_to_bi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date-grain star and publish it to a reporting database."""
    staged = {n: as_text(df) for n, df in
              read_operational(spark, source_dir, ["restaurants", "products", "food_orders"]).items()}
    star_tables = warehouse.star_from_staged(staged, "date")
    url = jdbc.embedded_database_url(f"bi_{uuid.uuid4().hex[:10]}")
    rows = []
    for name in schemas.STAR_TABLES:
        for column, sql_type in jdbc.publish_table(star_tables[name], url, name):
            rows.append((name, column, sql_type))
    return spark.createDataFrame(rows, "table_name string, column_name string, sql_type string")


def create_warehouse_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create restaurant_db and its four empty star tables if absent; list their
    columns."""
    work = fresh_dir(spark, "warehouse-schema")
    catalog.ensure_database(spark, "restaurant_db", f"{work}/restaurant_db.db")
    catalog.ensure_star_tables(spark, "restaurant_db")
    return catalog.star_columns(spark, "restaurant_db")


def seed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty a Parquet operational store and load the starter rows."""
    store = ParquetStore(spark, fresh_dir(spark, "seeded-store"))
    return reload.load_seed_rows(spark, store)


# -- order versions, incremental merge and streaming -----------------------------------------

def latest_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current version of every order after the change feed, with its change count."""
    return versions.latest_order_versions(read_table(spark, source_dir, "food_orders"),
                                          read_order_updates(spark, source_dir))


def incremental_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed into the stored history and fact, refresh the views."""
    root = fresh_dir(spark, "incremental-merge")
    t = read_operational(spark, source_dir, ["restaurants", "products", "food_orders"])
    state = incremental.merge_changes(spark, t["food_orders"],
                                      f"{source_dir}/order_updates.parquet", root)
    incremental.publish_state(spark, state, _job_db("incremental"), t["products"],
                              t["restaurants"])
    return incremental.current_fact(state)


def _streamed_state(spark: SparkSession, source_dir: str, purpose: str) -> OrderState:
    root = fresh_dir(spark, purpose)
    state = OrderState(spark, root)
    state.initialise(read_table(spark, source_dir, "food_orders"))
    stream = table_stream(spark, f"{source_dir}/order_updates.parquet", max_files_per_trigger=1_000)
    run_until_caught_up(state, stream, f"{root}/_checkpoint")
    return state


def streaming_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the change feed into the stored fact table until caught up."""
    return incremental.current_fact(_streamed_state(spark, source_dir, "streaming-upsert"))


def streaming_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales kept current by the streamed changes."""
    return _streamed_state(spark, source_dir, "streaming-monthly").monthly()


def forecast_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three months of sales forecast per restaurant after the history ends."""
    return forecast.forecast_monthly_sales(_fact(spark, source_dir, "date"),
                                           read_table(spark, source_dir, "restaurants"), 3)


def restaurant_order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each order status per restaurant and month."""
    return activity.order_status_mix(read_table(spark, source_dir, "food_orders"))


def reservation_vs_order_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reservations and orders per restaurant and day, side by side."""
    return activity.reservations_and_orders(read_table(spark, source_dir, "reservations"),
                                            read_table(spark, source_dir, "food_orders"))


def customer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who keep ordering in the months after their first order."""
    return activity.customer_retention(_fact(spark, source_dir, "date"))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many ids each declared rule flags, per table and column."""
    return integrity.quarantine_summary(
        integrity.validate_operational_tables(_operational(spark, source_dir)))


# -- search, service levels, history and audience ----------------------------------------------

def catalog_search_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dish catalog to a new search index; returns what was published."""
    t = read_operational(spark, source_dir, ["products", "menus", "restaurants"])
    documents = search_documents(t["products"], t["menus"], t["restaurants"])
    index = SearchIndex(spark, fresh_dir(spark, "search-index"))
    version = index.sync(documents, ambiguous_products(t["products"]))
    return index.published(version, documents.schema)


def table_occupancy_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables that reservations hold at once, beside those there are, to find overbooking."""
    return service.table_occupancy(read_table(spark, source_dir, "reservations"),
                                   read_table(spark, source_dir, "restaurants"))


def delivery_times_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from order to delivery per restaurant and month: median and 90th percentile."""
    return service.delivery_times(read_order_updates(spark, source_dir),
                                  read_table(spark, source_dir, "food_orders"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by time, restaurant and product with every subtotal, stored as a warehouse table."""
    db = _job_db("cube")
    catalog.ensure_database(spark, db, f"{fresh_dir(spark, 'sales-cube')}/warehouse.db")
    return catalog.replace_table(cube.sales_cube(_fact(spark, source_dir, "date")), db, "cubo_ventas")


def sales_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales as they were known after each month in which orders changed."""
    changes = read_order_updates(spark, source_dir)
    stored = fresh_dir(spark, "order-periods")
    past.order_periods(read_table(spark, source_dir, "food_orders"), changes).write.parquet(stored)
    return past.sales_as_known(spark.read.parquet(stored), past.month_ends(changes))


def order_status_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps between statuses that each restaurant's orders take, backward ones included."""
    return past.status_steps(read_table(spark, source_dir, "food_orders"), read_order_updates(spark, source_dir))


def active_users_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated users of the last 1, 7 and 30 days, from one stored summary per day."""
    stored = fresh_dir(spark, "daily-users")
    audience.daily_users(_complete_orders(spark, source_dir)).write.parquet(stored)
    return audience.active_users(spark.read.parquet(stored))


def streaming_order_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that a user places shortly after one another, as sessions, from the order stream."""
    stream = sessions.order_stream(spark, f"{source_dir}/food_orders.parquet")
    return sessions.order_sessions(sessions.collect_orders(stream, fresh_dir(spark, "order-sessions")))


# -- customers and owners -------------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users scored by how recently, how often and for how much they order."""
    return customers.customer_segments(_fact(spark, source_dir, "date"))


def dishes_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of dishes that users order together, compared with chance."""
    return customers.dishes_ordered_together(_fact(spark, source_dir, "date"))


def recommend_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten restaurants for each user to try, learned from users with the same taste."""
    return customers.recommend_restaurants(_fact(spark, source_dir, "date"),
                                           read_table(spark, source_dir, "restaurants"))


def owner_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per restaurant owner, issued once, with later corrections as adjustments."""
    periods = past.order_periods(read_table(spark, source_dir, "food_orders"), read_order_updates(spark, source_dir))
    return statements.issue(statements.owner_statements(periods, read_table(spark, source_dir, "restaurants")),
                            fresh_dir(spark, "owner-statements"))
