"""Incremental order merge: apply new change files to the stored warehouse.

The change feed is merged with the streaming upsert in "available now" mode:
each run applies exactly the change files it has not applied before (the
stream checkpoint records them) and stops. Progress therefore survives a stop
at any point, and a late file is picked up by the next run whatever the times
inside it. After the merge the catalog's order history and fact are pointed at
the committed state, so the report views see it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators import star
from comanda.sources import catalog
from comanda.streaming.state import OrderState
from comanda.streaming.upsert import run_until_caught_up, table_stream

def publish_state(spark: SparkSession, state: OrderState, db: str,
                  products: DataFrame, restaurants: DataFrame) -> None:
    """Expose the committed state in the catalog and refresh the report views."""
    catalog.ensure_database(spark, db, f"{state.root}/catalog")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.order_history AS {state.history_sql()}")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.fact_pedidos AS {state.fact_sql()}")
    for name, dim in (("dim_producto", star.product_dimension(products)),
                      ("dim_restaurante", star.restaurant_dimension(restaurants))):
        dim.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{name}")
    catalog.register_views(spark, db)


def merge_changes(spark: SparkSession, orders: DataFrame, changes_path: str,
                  state_root: str, buckets: int | None = None) -> OrderState:
    """Create the state from ``orders`` on the first run, then apply new change files.

    ``changes_path`` is one Parquet file or a folder of them.
    """
    state = OrderState(spark, state_root, buckets)
    state.initialise(orders)
    run_until_caught_up(state, table_stream(spark, changes_path),
                        f"{state_root}/_progress")
    return state


def current_fact(state: OrderState) -> DataFrame:
    return state.fact().select("pedido_id", "user_id", "restaurante_id", "producto_id",
                               "fecha", "total")
