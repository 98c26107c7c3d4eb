"""Near-duplicate groups by a parity-sketch join.

A text is the set of its five-word shingles. Two sets with a Jaccard similarity
of at least 75% differ in at most a seventh of their summed sizes. The shingles
are dealt to blocks by hash, and each block keeps the XOR of what it got: so a
pair with few differences agrees in some block, and texts are compared only if
they share one. A parity sketch with one bit per shingle then bounds the
difference from below and drops most pairs before the exact comparison.

Blocks depend on a set's size band; a set also enters the next band if a
similar set could lie there. Of its blocks a set offers only as many as could
differ, plus one, in an order all sets agree on. Blocks of very common shingles
come last in it, so shared boilerplate seldom brings texts together.

Nothing is compared twice with its own group: equal sets are one entry, each
entry is first compared with the least entry of its blocks, and later rounds
only compare entries that are not connected yet.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from comanda.llm.components import connected_components
from comanda.llm.store import in_few_parts, stored, wide_rows
from comanda.operators.joins import checked_broadcast

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# Texts sampled to learn which shingles are common, and how many must hold one.
COMMON_SAMPLE = 16_000
COMMON_FROM = 5

# One set in so many is counted to find blocks that many sets share, and how many
# counted sets make such a block. Its entries are numbered in parts of about _PART_ENTRIES.
_COUNTED_SHARE = 64
_CROWDED_FROM = 16
_PART_ENTRIES = 50_000

# Texts that one task turns into sets for the exact comparison.
_PART_TEXTS = 1_000

# Rows of open blocks times hubs that one round may always compare, however many hubs that is.
_ROUND_PAIRS = 1 << 26

_SMALLEST_BAND = 6

# 64-bit words of the brief sketch that blocks carry; no sketch is narrower.
_BRIEF_WORDS = (16 << _SMALLEST_BAND) // 64

# Words of the brief sketch folded once more, which drops most pairs of short texts at once.
_FOLDED_WORDS = 4


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles.

    A-Z count as lower case. A text of fewer than five words is one shingle;
    without a word the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    span = min(SHINGLE_WORDS, len(ids))
    runs = np.full(len(ids) - span + 1, span, dtype=np.uint64)
    for i in range(span):
        runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + len(runs)])
    return np.unique(runs)


def size_band(size: int) -> int:
    """Bands hold sizes from one power of four to the next; small sets share one."""
    return max(_SMALLEST_BAND, (max(size, 1).bit_length() - 1) // 2 * 2)


def block_keys(hashes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the blocks that a set offers, over its band and perhaps the next.

    The second array holds keys of common shingles that the set offers only to
    sets made of little else. Two similar sets that each have over a seventh of
    their size in blocks of one rarer shingle agree in such a block, too.
    """
    size, keys, idle = len(hashes), [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for band in sorted({size_band(size), size_band(size * 100 // SIMILAR_PERCENT)}) if size else ():
        block = hashes >> np.uint64(61 - band)  # two to eight blocks per shingle
        first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        content = np.bitwise_xor.reduceat(_mix(hashes), first)
        key = _mix(content ^ _mix(block[first] * np.uint64(64) + np.uint64(band)))
        spot = np.searchsorted(common, hashes)
        known = np.zeros(size, bool) if not len(common) else common[np.minimum(spot, len(common) - 1)] == hashes
        late = np.logical_and.reduceat(known, first)
        offered = np.lexsort((key, late))[:size // 3 + 1]
        rare = ~late & (np.diff(np.r_[first, size]) == 1)
        spared = late[offered] & (7 * rare.sum() > size)
        keys.append(key[offered[~spared]])
        idle.append(key[offered[spared]])
    return np.concatenate(keys), np.concatenate(idle)


def parity_sketch(hashes: np.ndarray) -> bytes:
    """One bit flipped per shingle, in a sketch sized by the set's band."""
    width = 16 << size_band(len(hashes))
    bits = np.bincount((_mix(hashes + np.uint64(1)) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _folded(sketch: np.ndarray, width: int) -> np.ndarray:
    """The narrower sketch that the same set would have in ``width`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, width), axis=0)


def least_difference(a: bytes, b: bytes) -> int:
    """Lower bound for the symmetric difference of two sets, from their sketches."""
    x, y = (np.frombuffer(s, dtype=np.uint8) for s in (a, b))
    if len(x) < len(y):
        x, y = y, x
    return int(np.bitwise_count(_folded(x, len(y)) ^ y).sum())


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles found in many texts of a bounded sample.

    Only the order of blocks depends on them, never which pairs are found.
    """
    share = min(1.0, COMMON_SAMPLE / max(documents.count(), 1))
    sample = documents.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1e6))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t).view(np.int64) for t in texts], dtype=object)

    rows = (sample.select(F.explode(shingles("text")).alias("s")).groupBy("s").count()
            .where(F.col("count") >= COMMON_FROM).select("s").collect())
    return np.sort(np.array([r["s"] for r in rows], dtype=np.int64).view(np.uint64))


def _described(documents: DataFrame) -> DataFrame:
    """Size, fingerprint, sketch and block keys of every document's set."""
    common = documents.sparkSession.sparkContext.broadcast(_common_shingles(documents))

    @F.pandas_udf("n long, print binary, sketch binary, brief array<long>, keys array<long>, idle array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            hashes = shingle_set(text)
            sketch = parity_sketch(hashes)
            brief = _folded(np.frombuffer(sketch, dtype=np.int64), _BRIEF_WORDS)
            out.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), sketch, brief,
                        *(k.view(np.int64) for k in block_keys(hashes, common.value))))
        return pd.DataFrame(out, columns=["n", "print", "sketch", "brief", "keys", "idle"])

    return stored(documents.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"),
                  "shingle-sets")


def _similar(pairs: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared exactly."""
    left, right = (sketches.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"),
                                   F.col("sketch").alias(f"s_{k}")) for k in ("a", "b"))

    @F.pandas_udf(T.IntegerType())
    def difference(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([least_difference(x, y) for x, y in zip(a, b)], dtype="int32")

    # similar: 100 * common >= p * union, with difference = union - common
    p = SIMILAR_PERCENT
    near = pairs.join(left, "a").join(right, "b")
    near = stored(near.where((100 + p) * difference("s_a", "s_b") <= (100 - p) * (F.col("n_a") + F.col("n_b")))
                  .select("a", "b", "n_a", "n_b"), "near-pairs")
    count = near.count()
    if not count:
        return near.select("a", "b")

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t).view(np.int64) for t in texts], dtype=object)

    named = checked_broadcast(in_few_parts(near.select(F.col("a").alias("doc_id")).unionByName(
        near.select(F.col("b").alias("doc_id"))).distinct(), 2 * count))
    sets = stored(in_few_parts(documents.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                               2 * count, _PART_TEXTS)
                  .select("doc_id", shingles("text").alias("set")), "candidate-sets")
    both = (near.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return stored(both.withColumn("common", common).where(
        100 * F.col("common") >= p * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b"),
        "similar-pairs")


def _crowded_blocks(offered: DataFrame) -> DataFrame:
    """Keys of blocks that many entries share, with the parts to number them in.

    A share of the entries is counted. That decides only how the work is split,
    never the result.
    """
    counted = offered.where(F.pmod(F.xxhash64("entry", F.lit(2)), F.lit(_COUNTED_SHARE)) == 0)
    return checked_broadcast(counted.groupBy("key").count().where(F.col("count") >= _CROWDED_FROM).select(
        "key", F.ceil(F.col("count") * _COUNTED_SHARE / _PART_ENTRIES + 1).alias("parts")))


def _shared_blocks(offered: DataFrame) -> DataFrame:
    """Entries of every block that two or more share, numbered from 1, with the least one as hub.

    A crowded block is numbered part by part, so no task gets all of it. Its
    numbers may leave one out.
    """
    part = F.pmod(F.xxhash64("entry", F.lit(3)), F.coalesce("parts", F.lit(1)))
    order = W.partitionBy("key", "part").orderBy("entry")
    numbered = stored(
        offered.join(_crowded_blocks(offered), "key", "left").withColumn("part", part)
        .select("key", "part", "parts", "entry", "n", "idle", F.row_number().over(order).alias("place"),
                F.first(F.struct("entry", "n", "idle")).over(order).alias("hub"),
                F.lag("entry").over(order).alias("before"), F.lead("entry").over(order).alias("after"))
        .where("before is not null or after is not null or parts is not null").drop("before", "after"),
        "shared-blocks")
    block = W.partitionBy("key")
    parts = checked_broadcast(
        numbered.where("parts is not null").groupBy("key", "part").agg(
            F.min("hub").alias("least"), F.count("*").alias("entries"))
        .select("key", "part", F.min("least").over(block).alias("least"),
                (F.sum("entries").over(block.orderBy("part")) - F.col("entries") + 1).alias("skipped")))
    hub = F.coalesce("least", "hub")
    place = F.when(F.col("entry") == hub["entry"], 1).otherwise(F.col("place") + F.coalesce("skipped", F.lit(0)))
    return numbered.join(parts, ["key", "part"], "left").select(
        "key", "entry", "n", "idle", place.alias("place"), hub["entry"].alias("hub"),
        hub["n"].alias("hub_n"), hub["idle"].alias("hub_idle"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    ``component_id`` is the least doc_id that a chain of similar texts leads
    to. Texts without a word, and NULL, are similar to nothing. Rows that share
    a doc_id are expected to share their text.
    """
    documents = wide_rows(documents.select("doc_id", "text"))
    described = _described(documents)
    filled = described.where("n > 0 and doc_id is not null")
    entries = stored(filled.groupBy("print").agg(F.min("doc_id").alias("entry")), "equal-sets")
    copies = checked_broadcast(filled.select("doc_id", "print").join(entries, "print")
                               .where("doc_id != entry").select("doc_id").distinct())
    single = filled.join(copies, "doc_id", "left_anti")

    offered = (single.select(F.explode("keys").alias("key"), "doc_id", "n", F.lit(False).alias("idle"))
               .unionByName(single.select(F.explode("idle").alias("key"), "doc_id", "n", F.lit(True).alias("idle"))))
    shared = _shared_blocks(offered.select("key", F.col("doc_id").alias("entry"), F.col("n").cast("int"), "idle"))

    sketches = described.select("doc_id", "n", "sketch").dropDuplicates(["doc_id"])
    briefs = described.select(F.col("doc_id").alias("entry"), "brief").dropDuplicates(["entry"])
    folds = [reduce(Column.bitwiseXOR, (F.col("brief")[i] for i in range(k, _BRIEF_WORDS, _FOLDED_WORDS)))
             .alias(f"fold_{k}") for k in range(_FOLDED_WORDS)]

    def near(words: list[tuple[Column, Column]]) -> Column:
        """Whether these words of two sketches leave the pair a chance to be similar."""
        apart = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in words)
        return (100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (F.col("n") + F.col("hub_n"))

    folded = near([(F.col(f"fold_{k}"), F.col(f"hub_fold_{k}")) for k in range(_FOLDED_WORDS)])
    brief = near([(F.get("brief", F.lit(i)), F.get("hub_brief", F.lit(i))) for i in range(_BRIEF_WORDS)])
    alike = 100 * F.least("n", "hub_n") >= SIMILAR_PERCENT * F.greatest("n", "hub_n")
    may_link = alike & ~(F.col("idle") & F.col("hub_idle"))

    def distinct_pairs(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("hub").alias("a"), F.col("entry").alias("b")).distinct()

    # First every entry meets the least one of its blocks, which its row names.
    found = _similar(distinct_pairs(shared.where("place > 1").where(may_link)), sketches, documents)
    groups = stored(connected_components(found), "components")
    blocks, start, width = shared.select("key", "entry", "n", "idle", "place"), 2, 4
    while True:
        # Only blocks whose entries are not all connected, and have more to compare, stay open.
        state = blocks.join(groups.withColumnRenamed("node", "entry"), "entry", "left").withColumn(
            "component", F.coalesce("component", "entry"))
        open_ = state.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max("place").alias("last"), F.min("idle").alias("idle")).where(
            f"low != high and last > {start} and not idle").select("key")
        state = stored(state.join(open_, "key", "left_semi").join(briefs, "entry").select("*", *folds), "open-blocks")
        rows = state.count()
        if not rows:
            break
        width = max(width, _ROUND_PAIRS // rows)
        blocks = state.select("key", "entry", "n", "idle", "place")
        hubs = state.where(f"place >= {start} and place < {start + width}").select(
            "key", F.col("entry").alias("hub"), F.col("place").alias("hub_place"),
            *(F.col(c).alias(f"hub_{c}") for c in state.columns if c not in ("key", "entry", "place")))
        pairs = distinct_pairs(state.join(hubs, "key").where(
            "place > hub_place and component != hub_component").where(folded & may_link & brief))
        found = _similar(pairs, sketches, documents)
        if not found.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = stored(connected_components(known.unionByName(found)), "components")
        start, width = start + width, width * 4

    names = entries.join(groups.withColumnRenamed("node", "entry"), "entry", "left").select(
        "print", F.coalesce("component", "entry").alias("component_id"))
    return described.select("doc_id", F.col("n").alias("n_shingles"), "print").join(
        names, "print", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id."""
    extra = near_duplicate_groups(documents).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(checked_broadcast(extra), "doc_id", "left_anti").select(*documents.columns)
