"""Structured Streaming over the order change feed.

The change feed arrives as Parquet files in a folder. A streaming query reads
them with the declared schema and hands each micro-batch to
:meth:`OrderState.apply`, which upserts it into the stored history, fact and
monthly tables. The query's checkpoint records which files each batch read;
the state's commit records which batch it applied last. Together they give
exactly-once application across stops and restarts: a restarted query resumes
at the first uncommitted batch, and a batch that was applied but not yet
checkpointed is recognised by its query and batch id and skipped. After the loss of
a checkpoint, a new query applies every change again, which alters nothing that
was applied before.

Late changes need no watermark: the merge keeps the greatest ``changed_at``
per order, so a change older than the one already applied loses whenever it
arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from comanda import schemas
from comanda.sources.files import is_folder
from comanda.streaming.state import OrderState


def change_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of change rows (order_updates layout) from Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.ORDER_UPDATES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the change table at ``path``: one Parquet file, or a folder of them."""
    if is_folder(spark, path):
        return change_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    folder, _, name = path.rpartition("/")
    return change_stream(spark, folder, name, max_files_per_trigger)


def start_upsert(state: OrderState, changes: DataFrame, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start the upsert query; each micro-batch is merged into ``state``.

    ``available_now`` processes every file present and stops (the incremental
    batch mode); otherwise the query runs continuously on ``processing_time``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names its query, the same one after every restart.
        query = batch.sparkSession.read.schema("id string").json(f"{checkpoint}/metadata").first()
        state.apply(batch, batch_id, query["id"])

    writer = (changes.writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(state: OrderState, changes: DataFrame, checkpoint: str) -> None:
    """Apply every change file present now, then stop."""
    start_upsert(state, changes, checkpoint, available_now=True).awaitTermination()
