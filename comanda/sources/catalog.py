"""The warehouse in the session catalog: database, star tables, report views, exports.

Every build writes the star tables as Parquet to new folders and then points the
catalog at them, so a build that stops half-way leaves the last star in place. The
folders of earlier builds stay until the warehouse's owner removes them. The
five report cubes are persistent views. Persistent views must be SQL text
and cannot refer to temporary views, so the cube definitions below restate the
reports of :mod:`comanda.operators.reports` in Spark SQL; tests check that both
forms agree.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators.joins import materialise

VIEW_NAMES = ["cubo_ventas_tiempo", "cubo_ventas_producto", "cubo_ventas_restaurante",
              "cubo_frecuencia_usuario", "cubo_ventas_diarias"]


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the warehouse database if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{loc}")


def ensure_star_tables(spark: SparkSession, db: str) -> None:
    """Create the four star tables, empty and as declared, if they are absent."""
    folder = _new_folder(spark, db)
    for table, cols in schemas.DECLARED_STAR.items():
        body = ", ".join(f"{c} {t}" for c, t in cols)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{table} ({body}) USING parquet "
                  f"LOCATION '{folder}/{table}'")


def _new_folder(spark: SparkSession, db: str) -> str:
    """A folder of the database that no earlier build has written to."""
    return f"{spark.catalog.getDatabase(db).locationUri}/build-{uuid.uuid4().hex}"


def star_columns(spark: SparkSession, db: str) -> DataFrame:
    """(table_name, column_name, data_type) of the four star tables."""
    rows = []
    for table in schemas.STAR_TABLES:
        for c in spark.catalog.listColumns(f"{db}.{table}"):
            rows.append((table, c.name, c.dataType))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def save_star(star: dict[str, DataFrame], db: str) -> None:
    """Replace data and schema of the star tables (Parquet).

    The four writes are independent, so their jobs are submitted side by side.
    The catalog switches to the new files only when all four are complete.
    """
    spark = star[schemas.STAR_TABLES[0]].sparkSession
    folder = _new_folder(spark, db)

    def save(table: str) -> None:
        star[table].write.parquet(f"{folder}/{table}")

    with ThreadPoolExecutor(max_workers=len(schemas.STAR_TABLES)) as pool:
        list(pool.map(save, schemas.STAR_TABLES))
    for table in schemas.STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
        spark.catalog.createTable(f"{db}.{table}", path=f"{folder}/{table}", source="parquet")


def replace_table(df: DataFrame, db: str, table: str) -> DataFrame:
    """Store ``df`` as a table of the database, in place of an earlier one, and read it back.

    The catalog switches to the new files only when they are complete.
    """
    spark, folder = df.sparkSession, _new_folder(df.sparkSession, db)
    df.write.parquet(f"{folder}/{table}")
    spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
    spark.catalog.createTable(f"{db}.{table}", path=f"{folder}/{table}", source="parquet")
    return spark.table(f"{db}.{table}")


def _money(col: str) -> str:
    return f"SUM(CAST({col} AS DECIMAL(38,2)))"


# Columns of the fact by which all cubes but the users' sum it up.
_TOTAL_KEYS = ["fecha", "producto_id", "restaurante_id"]


def view_sql(db: str, totals: str | None = None) -> dict[str, str]:
    """The five report cubes over the stored star tables.

    Dimension cubes aggregate the fact per key before joining the dimension;
    the monthly cube reads the fact's own fecha (the time dimension holds every
    fact time, so joining it would change nothing). With ``totals``, a relation as
    :func:`date_reports` stores it, all cubes but the users' read that instead of the fact.
    """
    f, p, r = f"{db}.fact_pedidos", f"{db}.dim_producto", f"{db}.dim_restaurante"
    sales, orders = ("SUM(ventas)", "SUM(pedidos)") if totals else (_money("total"), "COUNT(pedido_id)")
    by_date, by_product, by_restaurant = (f"{totals} WHERE {k} IS NOT NULL" if totals else f for k in _TOTAL_KEYS)
    return {
        "cubo_ventas_tiempo": f"""
            SELECT year(fecha) AS anio, month(fecha) AS mes,
                   CAST({sales} AS DOUBLE) AS total_ventas,
                   {orders} AS num_pedidos
            FROM {by_date} GROUP BY year(fecha), month(fecha) ORDER BY anio, mes""",
        "cubo_ventas_producto": f"""
            WITH k AS (SELECT producto_id, {sales} AS v, {orders} AS c
                       FROM {by_product} GROUP BY producto_id)
            SELECT d.nombre, CAST(SUM(k.v) AS DOUBLE) AS total_ventas, SUM(k.c) AS num_pedidos
            FROM k JOIN {p} d ON k.producto_id = d.producto_id
            GROUP BY d.nombre ORDER BY total_ventas DESC, nombre""",
        "cubo_ventas_restaurante": f"""
            WITH k AS (SELECT restaurante_id, {sales} AS v, {orders} AS c
                       FROM {by_restaurant} GROUP BY restaurante_id)
            SELECT d.nombre, CAST(SUM(k.v) AS DOUBLE) AS total_ventas, SUM(k.c) AS num_pedidos
            FROM k JOIN {r} d ON k.restaurante_id = d.restaurante_id
            GROUP BY d.nombre ORDER BY total_ventas DESC, nombre""",
        "cubo_frecuencia_usuario": f"""
            SELECT user_id, COUNT(pedido_id) AS pedidos_realizados,
                   CAST({_money('total')} AS DOUBLE) AS total_gastado
            FROM {f} GROUP BY user_id ORDER BY pedidos_realizados DESC, user_id""",
        "cubo_ventas_diarias": f"""
            SELECT fecha, CAST({sales} AS DOUBLE) AS total_ventas,
                   {orders} AS num_pedidos
            FROM {by_date} GROUP BY fecha ORDER BY fecha""",
    }


def register_views(spark: SparkSession, db: str) -> None:
    """Create or replace the five report views in the warehouse database."""
    for name, sql in view_sql(db).items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {sql}")


def read_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    return spark.table(f"{db}.{name}")


def date_reports(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """The rows of the five report views of a date-grain warehouse, by view name.

    One pass over the fact sums it up per day, per product and per restaurant, and
    four reports start from those totals. Users are many more, so their report
    reads its view.
    """
    fact = read_table(spark, db, "fact_pedidos")
    totals = materialise(fact.groupingSets([[k] for k in _TOTAL_KEYS], *_TOTAL_KEYS).agg(
        F.expr(_money("total")).alias("ventas"), F.count("pedido_id").alias("pedidos")))
    users = "cubo_frecuencia_usuario"
    shared = {view: spark.sql(sql, totals=totals) for view, sql in view_sql(db, "{totals}").items() if view != users}
    return shared | {users: read_table(spark, db, users)}


def export_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as a CSV folder with header, in report order.

    A sorted report keeps its order across the written part files; with
    ``single_file`` it is merged into one file without a shuffle.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
