"""Byte-limited shards by extendible hashing.

A document's shard is a prefix of its hash's bits. All documents start in one
bucket; a bucket over the byte limit splits on its next bit, and only it does,
so shards end close to the limit without a global sort. The directory is built
from one small row per hash cell, never from single documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.store import stored
from comanda.operators.joins import checked_broadcast

MAX_SHARD_BYTES = 64 * 1024 * 1024

# Hash bits that cells have beyond the mean depth of a shard.
_SPARE_BITS = 6


def _prefix(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(sizes: DataFrame, max_bytes: int, bits: int) -> DataFrame:
    """Shard of every hash cell, from the documents' ``_hash`` and ``_bytes``.

    Returns cell, shard (``b`` and the bits of its prefix; NULL if even the
    cell is over the limit) and shard_bytes.
    """
    cells = stored(sizes.groupBy(_prefix(F.col("_hash"), bits).alias("cell"))
                   .agg(F.sum("_bytes").alias("bytes")), "hash-cells")
    buckets = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    buckets = buckets.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    fitting = (buckets.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total"))
               .where(F.col("total") <= max_bytes))
    widest = (buckets.join(fitting, ["depth", "prefix"]).groupBy("cell")
              .agg(F.min(F.struct("depth", "prefix", "total")).alias("w")))
    bits_of = F.when(F.col("w.depth") == 0, F.lit("")).otherwise(
        F.expr("lpad(bin(w.prefix), w.depth, '0')"))
    return cells.select("cell").join(widest, "cell", "left").select(
        "cell", F.when(F.col("w").isNotNull(), F.concat(F.lit("b"), bits_of)).alias("shard"),
        F.col("w.total").alias("shard_bytes"))


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``shard`` and ``shard_bytes``, the UTF-8 bytes of its texts.

    Every row is kept. No shard exceeds ``max_bytes``, except one that holds a
    single text which does so alone. NULL texts count 0 bytes. Rows that share a
    key share its hash; if together they exceed the limit, they are dealt on
    the hash of their row number instead (shards named ``r...``). Columns
    already named ``shard`` or ``shard_bytes`` are replaced.
    """
    return _assign(documents.drop("shard", "shard_bytes"), F.xxhash64(key), max_bytes, text, "")


def _assign(rows: DataFrame, hashed: Column, max_bytes: int, text: str, name: str) -> DataFrame:
    columns = rows.columns
    rows = (rows.withColumn("_hash", hashed)
            .withColumn("_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")))
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    bits = min(48, max(0, math.ceil(math.log2(max(total, 1) / max_bytes))) + _SPARE_BITS)
    directory = checked_broadcast(shard_directory(rows.select("_hash", "_bytes"), max_bytes, bits))
    placed = rows.withColumn("_cell", _prefix(F.col("_hash"), bits)).join(
        directory.withColumnRenamed("cell", "_cell"), "_cell")
    done = placed.where("shard is not null").withColumn("shard", F.concat(F.lit(name), "shard"))
    if directory.where("shard is null").isEmpty():
        return done.select(*columns, "shard", "shard_bytes")
    # Cells over the limit hold a huge text or many rows of one key.
    left = stored(placed.where("shard is null").select(*columns, "_bytes"), "crowded-cells")
    huge = left.where(F.col("_bytes") > max_bytes).select(
        *columns, F.concat(F.lit(name + "x"), F.hex(F.monotonically_increasing_id())).alias("shard"),
        F.col("_bytes").alias("shard_bytes"))
    rest = left.where(F.col("_bytes") <= max_bytes).select(*columns)
    done = done.select(*columns, "shard", "shard_bytes").unionByName(huge)
    if rest.isEmpty():
        return done
    return done.unionByName(_assign(rest, F.xxhash64(F.monotonically_increasing_id(), F.lit(len(name))),
                                    max_bytes, text, name + "r"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard under ``path``; each is written by one task, as its size is bounded."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
