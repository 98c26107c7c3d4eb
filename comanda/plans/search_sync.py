"""Keeping a dish search index in step with the product catalog.

Each run compares the catalog's search documents with the state published
last. New and changed documents are written as JSON lines that an index can
load, and the ids of those that are gone beside them; nothing is written when
nothing changed. Under the folder of the index lie

* ``runs/version=N-<run>/upserts``, ``removals`` and ``state``: what a run
  publishes, removes, and the documents that are in the index after it;
* ``runs/version=N-<run>/ambiguous``: product ids that several rows carry;
* ``commits/version=N``: the folder of the run that made version N.

A run counts from its commit record on, which is written last. One that stops
earlier leaves the last version in place, so the next run finds all its changes
again. Load the runs of all commit records in order, each whole; loading one
twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.parsing import parse_money
from comanda.operators.joins import materialise
from comanda.sources import files

KEY = "producto_id"


def search_documents(products: DataFrame, menus: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One document per product that has a name, a readable price and an id of its own.

    Menu and restaurant values are NULL where the row is missing. Products of
    unavailable restaurants stay: the index filters by ``is_available``.
    """
    rows = products.select(F.col("id").alias(KEY), F.col("name").alias("nombre"),
                           parse_money("price").alias("price"), "menu_id")
    # Rows of one id are few, so the count and the only row come from one aggregation.
    single = rows.groupBy(KEY).agg(F.count("*").alias("rows"), F.first(F.struct(*rows.columns[1:])).alias("row"))
    dishes = (single.where("rows = 1 and producto_id is not null").select(KEY, "row.*")
              .where("nombre is not null and price is not null"))
    return (dishes.join(menus.select(F.col("id").alias("menu_id"), F.col("name").alias("menu_nombre"),
                                     F.col("restaurant_id").alias("restaurante_id")), "menu_id", "left")
            .join(restaurants.select(F.col("id").alias("restaurante_id"), F.col("name").alias("restaurante_nombre"),
                                     "is_available"), "restaurante_id", "left")
            .select(KEY, "nombre", "price", "menu_id", "menu_nombre", "restaurante_id", "restaurante_nombre",
                    "is_available"))


def ambiguous_products(products: DataFrame) -> DataFrame:
    """Product ids on several rows, with the number of rows."""
    return products.groupBy(F.col("id").alias(KEY)).agg(F.count("*").alias("rows")).where("rows > 1")


class SearchIndex:
    """The published state of one index, under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        commits = f"{self.root}/commits"
        return sorted(int(name.split("=")[1]) for name in files.child_names(self.spark, commits)
                      if name.startswith("version=") and files.exists(self.spark, f"{commits}/{name}/_SUCCESS"))

    def run_folder(self, version: int) -> str:
        return self.spark.read.schema("folder string").json(
            f"{self.root}/commits/version={version:012d}").first()["folder"]

    def documents(self, schema) -> DataFrame:
        """What the index holds after the last committed run."""
        done = self.versions()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.run_folder(done[-1])}/state")

    def sync(self, documents: DataFrame, ambiguous: DataFrame | None = None) -> int | None:
        """Publish what differs from the last version; the new version, or None without changes."""
        now = materialise(documents)
        before = self.documents(now.schema)
        both = now.select(KEY, F.struct(*now.columns).alias("new")).join(
            before.select(KEY, F.struct(*now.columns).alias("old")), KEY, "full")
        changes = materialise(both.where(~F.col("new").eqNullSafe(F.col("old"))))
        done = self.versions()
        if changes.isEmpty() and done:
            return None
        version = done[-1] + 1 if done else 0
        folder = f"{self.root}/runs/version={version:012d}-{uuid.uuid4().hex[:12]}"
        (changes.where("new is not null").select("new.*").write.option("ignoreNullFields", "false")
         .json(f"{folder}/upserts"))
        changes.where("new is null").select(KEY).write.json(f"{folder}/removals")
        if ambiguous is not None:
            ambiguous.write.json(f"{folder}/ambiguous")
        now.write.parquet(f"{folder}/state")
        # A commit without its success marker is from a run that stopped here.
        (self.spark.createDataFrame([(folder,)], "folder string").coalesce(1)
         .write.mode("overwrite").json(f"{self.root}/commits/version={version:012d}"))
        return version

    def published(self, version: int, schema) -> DataFrame:
        """New and changed documents of one run."""
        return self.spark.read.schema(schema).json(f"{self.run_folder(version)}/upserts")

    def removed(self, version: int) -> DataFrame:
        """Ids that one run takes out of the index."""
        return self.spark.read.schema(f"{KEY} long").json(f"{self.run_folder(version)}/removals")


# Reference SQL (DuckDB dialect) for the documents of a first run.
SEARCH_DOCUMENTS_SQL = r"""
WITH single AS (
  SELECT id AS producto_id, any_value(name) AS nombre, any_value(menu_id) AS menu_id,
         CASE WHEN regexp_full_match(trim(any_value(price)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(any_value(price)) AS DECIMAL(10,2)) END AS price
  FROM products GROUP BY id HAVING COUNT(*) = 1)
SELECT producto_id, nombre, price, menu_id, m.name AS menu_nombre, m.restaurant_id AS restaurante_id,
       r.name AS restaurante_nombre, r.is_available
FROM single LEFT JOIN menus m ON m.id = menu_id LEFT JOIN restaurants r ON r.id = m.restaurant_id
WHERE nombre IS NOT NULL AND price IS NOT NULL
"""
