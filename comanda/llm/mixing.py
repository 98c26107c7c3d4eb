"""Mix sources to target weights in blocks of fixed length.

The words of each source form one long stream, cut into blocks of equal
length. A source's target says how many of its blocks the mix takes. How many
of them go to each output shard is a multinomial draw, and each source's slots
run through its blocks in a pseudorandom order, every block once before any
comes again. Slots and documents then meet in a join on the block's index.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from comanda.llm.store import stored
from comanda.llm.words import WORD_AND_SPACE_PATTERN, let, word_count

BLOCK_WORDS = 1_024
OUTPUT_SHARDS = 64
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2

# Documents whose places are summed up in one group; so a source that holds
# a third of all documents still spreads over many tasks.
_GROUP_DOCUMENTS = 2_000


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; what a source cannot give at ``most`` times its size is reshared."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), min(total, most * sum(sizes))
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = [i for i in sorted(open_) if weights[i] * scale >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * scale
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
            open_.remove(i)
    return targets


def permuted(index: np.ndarray, size: int, key: int, back: bool = False) -> np.ndarray:
    """Places of ``index`` in a pseudorandom order of ``range(size)``, or back from there.

    A four-round Feistel network shuffles the next power of four; numbers that
    fall outside the range go through it again until they are inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in reversed(range(4)) if back else range(4):
            given = left if back else right
            mixed = (given + np.uint64(zlib.crc32(f"{key}/{turn}".encode()))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(31)) & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= size
    return out.astype(np.int64)


@dataclass(frozen=True)
class SourcePlan:
    """How a source of ``size`` words fills its slots."""

    size: int
    taken: int
    block: int
    key: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block)

    @property
    def passes(self) -> int:
        """Times that the mix takes the whole source."""
        return self.taken // self.size if self.size else 0

    def _before(self, place: np.ndarray, turn: int) -> np.ndarray:
        """Words in the slots of a pass before ``place``; one block may be short."""
        short = permuted(np.array([self.blocks - 1]), self.blocks, self.key + turn, back=True)[0]
        return place * self.block - np.where(place > short, self.blocks * self.block - self.size, 0)

    @property
    def slots(self) -> int:
        rest = self.taken - self.passes * self.size
        if not rest:
            return self.passes * self.blocks
        place = np.arange(rest // self.block, min(rest // self.block + 2, self.blocks) + 1)
        return self.passes * self.blocks + int(place[self._before(place, self.passes) >= rest][0])

    def fill(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block of each slot, its length, and how many of its first words are taken."""
        turn, place = slot // self.blocks, slot % self.blocks
        block, words = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
        for t in np.unique(turn).tolist():
            at = turn == t
            block[at] = permuted(place[at], self.blocks, self.key + t)
            room = np.iinfo(np.int64).max if t < self.passes else (
                self.taken - self.passes * self.size - self._before(place[at], t))
            words[at] = room
        length = np.minimum(self.block, self.size - block * self.block)
        return block, length, np.minimum(words, length)


def shard_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each output shard (rows).

    Each shard's counts are a multinomial draw, weighted by the slots that
    every source has left; so the totals come out exactly.
    """
    rng = np.random.default_rng(seed)
    left = np.array(slots, dtype=np.int64)
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for i in range(shards):
        need = int(left.sum()) // (shards - i)
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[i] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


def mix_rows(rows: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
             most: int = MAX_PASSES, block: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS,
             seed: int = 1) -> DataFrame:
    """What the mix takes of each row of ``row`` (unique), ``source`` and ``size``.

    The rows of a source are ordered by ``place``, a whole number, by default a
    hash of ``row``. Where ``row`` depends on files or partitions, give a hash
    of the content, so that reruns agree.
    Sources in code point order, NULL last, take the ``weights`` in turn. The
    mix holds ``total_share`` times all words. Returns row, source_size, target,
    taken, and pieces: ranges of the row's words (begin, length), each with the
    pass through the source that takes it (turn) and the output shard it goes
    to. One small record per source passes through the driver.
    """
    spark = rows.sparkSession
    if "place" not in rows.columns:
        rows = rows.withColumn("place", F.xxhash64("row"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [int(r["size"]) for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                           total_share * sum(sizes), most)
    plans = [SourcePlan(s, min(round(t), most * s), block, zlib.crc32(f"{seed}/{r['source']}".encode()))
             for s, t, r in zip(sizes, targets, totals)]
    known = spark.createDataFrame(
        [(i, r["source"], s, t) for i, (r, s, t) in enumerate(zip(totals, sizes, targets))],
        "number int, source string, source_size long, target double")
    rows = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["source"])).select(
        "row", "place", "number", "size", "source_size", "target")

    # Place of each row in its source's stream: sums within groups, then over groups.
    groups = max(1, sum(r["n"] for r in totals) // _GROUP_DOCUMENTS)
    rows = rows.withColumn("grp", F.pmod("place", F.lit(groups)))
    offsets = (rows.groupBy("number", "grp").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(
                   W.partitionBy("number").orderBy("grp")) - F.col("words")).drop("words"))
    within = F.sum("size").over(W.partitionBy("number", "grp").orderBy("place", "size", "row")) - F.col("size")
    placed = (rows.withColumn("within", within).join(offsets, ["number", "grp"])
              .withColumn("start", F.col("offset") + F.col("within")))
    parts = placed.where("size > 0").select("row", "number", "start", "size", F.explode(F.expr(
        f"sequence(start div {block}, (start + size - 1) div {block})")).alias("block"))

    taken = _block_takes(spark, plans, shards, seed)
    begin = F.greatest(F.lit(0), F.col("start") - F.col("block") * block)
    end = F.least(F.lit(block), F.col("start") + F.col("size") - F.col("block") * block)
    pieces = parts.join(taken, ["number", "block"]).select("row", F.struct(
        "turn", (F.col("block") * block - F.col("start") + begin).alias("begin"),
        (F.least(end, "words") - begin).alias("length"), "shard").alias("p"))
    by_row = (pieces.where("p.length > 0").groupBy("row")
              .agg(F.sum("p.length").alias("taken"), F.sort_array(F.collect_list("p")).alias("pieces")))
    return rows.select("row", "source_size", "target").join(by_row, "row", "left").withColumn(
        "taken", F.coalesce("taken", F.lit(0)).cast("long"))


def _block_takes(spark, plans: list[SourcePlan], shards: int, seed: int) -> DataFrame:
    """Every take of a block: source number, block, output shard, turn, and how many first words."""
    counts = shard_counts([p.slots if p.size else 0 for p in plans], shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    runs = [(i, s, int(first[i, s]), int(counts[i, s]))
            for i in range(shards) for s in range(len(plans)) if counts[i, s]]
    slots = (spark.createDataFrame(runs, "shard int, number int, first long, n long")
             .repartition(max(1, min(len(runs), 2 * spark.sparkContext.defaultParallelism)), "shard", "number")
             .select("shard", "number", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot")))

    @F.pandas_udf("block long, words long, turn long")
    def fill(number: pd.Series, slot: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(slot), 3), dtype=np.int64)
        for s in number.unique():
            at = (number == s).to_numpy()
            places = slot.to_numpy()[at]
            block, _, words = plans[s].fill(places)
            out[at] = np.column_stack((block, words, places // plans[s].blocks))
        return pd.DataFrame(out, columns=["block", "words", "turn"])

    return slots.select("shard", "number", fill("number", "slot").alias("f")).select("shard", "number", "f.*")


def mix_documents(documents: DataFrame, shard_column: str | None = None, **options) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``.

    A document appears once per time that the mix takes some of it. A take
    that covers only some blocks holds those words, with the white space after
    them. Documents without a word are left out, as they add nothing to a
    token stream. ``n_chars``, if present, is set to the new length.

    With ``shard_column``, that column names the output shard, and a document
    whose blocks go to several shards has a row with its words in each.
    """
    columns = [c for c in documents.columns if c != shard_column]
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id())
                  .withColumn("_place", F.xxhash64(*(c for c in ("doc_id", "text") if c in columns)))
                  .withColumn("_size", word_count(F.col("text"))), "numbered-documents")
    takes = mix_rows(rows.select(F.col("_row").alias("row"), F.col("_place").alias("place"), F.col("source").cast(T.StringType()).alias("source"),
                                 F.col("_size").alias("size")), **options)
    takes = takes.where("taken > 0").select(F.col("row").alias("_row"), F.col("pieces").alias("_pieces"))
    copy = "struct(p.turn)" if shard_column is None else "struct(p.turn, p.shard)"
    copies = rows.join(takes, "_row").withColumn(
        "_copy", F.explode(F.expr(f"array_distinct(transform(_pieces, p -> {copy}))")))
    kept = copies.withColumn("_pieces", F.expr(f"filter(_pieces, p -> {copy} = _copy)"))
    whole = F.expr("aggregate(_pieces, 0L, (n, p) -> n + p.length) = _size")
    cut = let(F.regexp_extract_all("text", F.lit(WORD_AND_SPACE_PATTERN), F.lit(0)),
              lambda words: F.array_join(F.flatten(F.transform("_pieces", lambda p: F.slice(
                  words, (p.begin + 1).cast("int"), p.length.cast("int")))), ""))
    out = kept.withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*columns, *([F.col("_copy.shard").alias(shard_column)] if shard_column else []))
