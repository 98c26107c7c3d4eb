"""The stored order state that change batches are merged into.

Under one root folder lie:

* ``history`` - the typed current version of every order at the last merge, and
  ``fact``, the ``fact_pedidos`` rows of those versions (complete ones);
* ``changes`` - per batch since then, the orders it changed: new and old version;
* ``monthly`` - sales and order count per month over the current fact;
* ``unassigned`` - change rows without an order id.

A batch writes only the orders that it changes. Readers put the newest change of
an order in place of its merged row. Once the changes reach a share of the
merged rows, or many batches have come in, they are merged into new ``history`` and
``fact`` folders. History and fact are split into buckets by a hash of the
order id, as many as their size asks for, so a batch reads only the buckets
that its ids fall into.

Old versions leave their month in the monthly table and new ones enter theirs,
so a changed order moves between months and never counts twice.

A batch becomes visible only when its commit record is written: a small JSON
folder per version under ``_commits``. A batch that stops half-way leaves no
record, and re-running it overwrites its own partial folders; a batch id at or below
the last committed one of the same stream is skipped, so no batch is applied
twice. A stream that lost its checkpoint counts from 0 again under a new name,
so its batches are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators import versions
from comanda.operators.joins import checked_broadcast, materialise
from comanda.sources import files

SUM_TYPE = T.DecimalType(38, 2)

# Orders per bucket of the merged tables; small tables get one bucket per core.
BUCKET_ORDERS = 2_000_000

# Changes are merged once they reach this share of the merged orders, or so many batches.
MERGE_SHARE = 0.2
MERGE_BATCHES = 100

_VERSION_COLUMNS = ["_is_change", "changed_at", *versions.VALUE_COLUMNS]
_HISTORY_COLUMNS = ["id", *_VERSION_COLUMNS]
_FACT_SOURCES = {"pedido_id": "id", "user_id": "user_id", "restaurante_id": "restaurant_id",
                 "producto_id": "product_id", "fecha": "order_date", "total": "total_price"}


class OrderState:
    """Orders under ``root``; ``buckets`` overrides the number that their size asks for."""

    COMMITS_PER_BLOCK = 1000
    _COMMIT_SCHEMA = ("version long, stream string, batch_id long, base long, buckets int, "
                      "orders long, changed long, monthly long")

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._made: set[str] = set()      # folders that this object wrote
        self._outdated: set[str] = set()  # those of them that the last merge replaced

    # -- layout -----------------------------------------------------------------
    def _dir(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def _write(self, df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(folder)
        self._made.add(folder)
        return self.spark.read.parquet(folder)

    @staticmethod
    def _bucket(buckets: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")

    # -- commit records ---------------------------------------------------------------
    def latest_commit(self) -> dict | None:
        """The last committed version.

        A commit folder counts once Spark has finished writing it. Commit
        folders are grouped in blocks of versions and looked through from the
        newest, so this does not slow down as batches accumulate.
        """
        commits = f"{self.root}/_commits"
        for block in sorted(files.child_names(self.spark, commits), reverse=True):
            for name in sorted(files.child_names(self.spark, f"{commits}/{block}"), reverse=True):
                if files.exists(self.spark, f"{commits}/{block}/{name}/_SUCCESS"):
                    return self.spark.read.schema(self._COMMIT_SCHEMA).json(
                        f"{commits}/{block}/{name}").first().asDict()
        return None

    def _commit(self, record: dict) -> None:
        version = record["version"]
        (self.spark.createDataFrame([record], self._COMMIT_SCHEMA).coalesce(1).write.mode("overwrite")
         .json(f"{self.root}/_commits/block={version // self.COMMITS_PER_BLOCK:09d}"
               f"/version={version:012d}"))

    # -- reading --------------------------------------------------------------------
    def _current_sql(self, table: str, key: str, columns: dict[str, str], rule: str) -> str:
        """Rows of a merged table, with the newest changes in place of theirs."""
        c = self.latest_commit()
        merged = f"SELECT {', '.join(columns)} FROM parquet.`{self._dir(table, c['base'])}`"
        if c["version"] == c["base"]:
            return merged
        newest = (f"SELECT id AS {key}, max(new) AS new FROM parquet.`{self.root}/changes/base={c['base']}` "
                  f"WHERE v <= {c['version']} GROUP BY id")
        return (f"WITH newest AS ({newest}) {merged} LEFT ANTI JOIN newest USING ({key}) UNION ALL "
                f"SELECT {', '.join(f'{source} AS {name}' for name, source in columns.items())} "
                f"FROM newest WHERE {rule}")

    def history_sql(self) -> str:
        """Spark SQL for the typed current version of every order."""
        return self._current_sql("history", "id", {
            "id": "id", **{c: f"new.{c}" for c in _VERSION_COLUMNS}}, "true")

    def fact_sql(self) -> str:
        """Spark SQL for the current ``fact_pedidos`` rows."""
        columns = {name: f"new.{source}" for name, source in _FACT_SOURCES.items()}
        rule = " AND ".join(f"{c} IS NOT NULL" for n, c in columns.items() if n != "pedido_id")
        return self._current_sql("fact", "pedido_id", {
            **columns, "pedido_id": "pedido_id", "fecha": "CAST(new.order_date AS DATE)"}, rule)

    def history(self) -> DataFrame:
        return self.spark.sql(self.history_sql())

    def fact(self) -> DataFrame:
        return self.spark.sql(self.fact_sql())

    def monthly(self) -> DataFrame:
        """(anio, mes, total_ventas double, num_pedidos) over the current fact."""
        m = self.spark.read.parquet(self._dir("monthly", self.latest_commit()["monthly"]))
        return (m.select("anio", "mes", F.col("_ventas").cast("double").alias("total_ventas"),
                         "num_pedidos").orderBy("anio", "mes"))

    def unassigned(self) -> DataFrame:
        """Change rows that arrived without an order id, set aside for numbering.

        Rows that two streams delivered are in it once for each ``stream``.
        """
        return self.spark.read.parquet(f"{self.root}/unassigned")

    # -- writing ------------------------------------------------------------------------
    @staticmethod
    def _monthly_of(fact: DataFrame, sign: int) -> DataFrame:
        return (fact.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
                .agg((F.sum(F.col("total").cast(SUM_TYPE)) * F.lit(sign)).cast(SUM_TYPE)
                     .alias("_ventas"),
                     (F.count(F.lit(1)) * F.lit(sign)).alias("num_pedidos")))

    def _write_merged(self, candidates: DataFrame, version: int, orders: int) -> tuple[DataFrame, int]:
        """Write history and fact of the latest versions; returns the facts and the bucket count.

        One shuffle both groups each id and lays the rows out. Every bucket has a task
        and a file of its own, so what a task reads does not grow with the table.
        """
        buckets = self.buckets or max(self.spark.sparkContext.defaultParallelism, -(-orders // BUCKET_ORDERS))
        by_bucket = candidates.withColumn("bucket", self._bucket(buckets)).repartitionById(buckets, F.col("bucket"))
        history = self._write(versions.latest(by_bucket, keys=("bucket", "id")),
                              self._dir("history", version), "bucket")
        # The fact has no bucket folders: it is read whole, and joined by order id.
        return self._write(versions.facts_of(history), self._dir("fact", version)), buckets

    def initialise(self, orders: DataFrame) -> None:
        """Version 0 from the order table (exact repeats once), unless state exists."""
        if self.latest_commit() is not None:
            return
        base = versions.as_candidates(orders, orders.limit(0).withColumn(
            "changed_at", F.lit(None).cast("timestamp_ntz")))
        count = orders.count()
        fact, buckets = self._write_merged(versions.typed(base), 0, count)
        self._write(self._monthly_of(fact, 1), self._dir("monthly", 0))
        self._commit({"version": 0, "stream": "", "batch_id": -1, "base": 0, "buckets": buckets,
                      "orders": count, "changed": 0, "monthly": 0})

    def apply(self, changes: DataFrame, batch_id: int, stream: str = "direct") -> None:
        """Merge one batch of change rows (order_updates layout).

        ``stream`` names the sequence that ``batch_id`` counts.
        """
        c = self.latest_commit()
        if c is None:
            raise RuntimeError("initialise the order state before applying changes")
        if stream == c["stream"] and batch_id <= c["batch_id"]:
            return  # already applied before a restart
        version = c["version"] + 1
        changes.where(F.col("id").isNull()).write.mode("overwrite").parquet(
            f"{self.root}/unassigned/stream={stream}/batch={batch_id:012d}")

        incoming = versions.as_candidates(changes.limit(0).drop("changed_at"), changes)
        incoming = materialise(versions.latest(versions.typed(incoming)).select(*_HISTORY_COLUMNS))
        ids = checked_broadcast(incoming.select("id"))
        touched = [r[0] for r in incoming.select(self._bucket(c["buckets"])).distinct().collect()]
        stored = self.spark.read.parquet(self._dir("history", c["base"])).where(
            F.col("bucket").isin(touched)).select(*_HISTORY_COLUMNS)
        folder = f"{self.root}/changes/base={c['base']}"
        if c["version"] > c["base"]:
            stored = stored.unionByName(self.spark.read.parquet(folder).where(
                F.col("v") <= c["version"]).select("id", "new.*"))

        # Old and new version side by side, for the orders that this batch changes.
        seen = stored.join(ids, "id", "left_semi").withColumn("_old", F.lit(True)).unionByName(
            incoming.withColumn("_old", F.lit(False)))
        value = F.struct(*_VERSION_COLUMNS)
        changed = self._write(
            seen.groupBy("id").agg(F.max(value).alias("new"), F.max(F.when(F.col("_old"), value)).alias("old"))
            .where(~F.col("new").eqNullSafe(F.col("old"))), f"{folder}/v={version}")

        monthly = self.spark.read.parquet(self._dir("monthly", c["monthly"]))
        for side, sign in (("old", -1), ("new", 1)):
            monthly = monthly.unionByName(self._monthly_of(
                versions.facts_of(changed.select("id", f"{side}.*")), sign))
        self._write(monthly.groupBy("anio", "mes").agg(
            F.sum("_ventas").cast(SUM_TYPE).alias("_ventas"), F.sum("num_pedidos").alias("num_pedidos"))
            .where(F.col("num_pedidos") != 0), self._dir("monthly", version))
        c |= {"version": version, "stream": stream, "batch_id": batch_id, "monthly": version,
              "changed": c["changed"] + changed.count()}
        self._commit(c)
        if c["changed"] > MERGE_SHARE * c["orders"] or version - c["base"] >= MERGE_BATCHES:
            self.merge()

    def merge(self) -> None:
        """Merge the changes since the last merge into new history and fact folders.

        Readers may still use the replaced folders until the next merge, which
        removes them. Folders from earlier runs are never removed; those of
        versions below the ``base`` of the latest commit are no longer read.
        """
        c = self.latest_commit()
        if c["version"] == c["base"]:
            return
        version, current = c["version"] + 1, self.history()
        orders = c["orders"] + c["changed"]
        _, buckets = self._write_merged(current, version, orders)
        self._commit(c | {"version": version, "base": version, "buckets": buckets, "changed": 0,
                          "orders": orders})
        for folder in self._outdated:
            files.remove(self.spark, folder)
        current_folders = {self._dir("history", version), self._dir("fact", version),
                           self._dir("monthly", c["monthly"])}
        self._outdated, self._made = self._made - current_folders, self._made & current_folders
