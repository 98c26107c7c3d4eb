"""Near-duplicate groups by SetSketch registers.

A text is the set of its three-word shingles. A register holds the least of the
set's exponentially distributed hashes, rounded to a power of 1.001: the
registers of a union are the greater ones of its parts, and two sets agree in a
register about as often as they share a shingle. Texts meet if a band of five
registers agrees; with forty bands, a pair at the similarity limit is missed
once in ten billion times. How often one set's registers are greater, less or
equal gives the likelihood of every similarity, and only pairs for which the
limit is not far less likely than the best guess are compared in full.

Many edited copies of one text share bands though they are not similar enough to
each other. So texts also carry one parity bit per part of their set: the bits in
which two texts differ never outnumber the shingles in which they do, which drops
such pairs where they meet.

Equal sets are one entry. In a band that many texts share, a few entries meet
all others first. Later rounds compare further ones, but only where texts are
still in different groups, so a large group of copies never forms all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.components import connected_components
from comanda.llm.store import stored, wide_rows
from comanda.operators.joins import checked_broadcast

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85

BANDS = 40
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS

# Registers grow by one when the least hash shrinks by this factor.
BASE = 1.001
_RATE = 20.0
_LARGEST_REGISTER = 2 ** 16 - 1

_HASHES_AT_ONCE = 20_000

# A pair is dropped unseen if the limit is e^-20 times as likely as the best guess.
UNLIKELY = 20.0

# The lowest bits of the registers fill this many 64-bit words. Of sets at the
# limit, fewer than one pair in a billion differs in more than so many bits.
_BRIEF_WORDS = (REGISTERS + 63) // 64
_BRIEF_DIFFERENCE = 45

# 64-bit words of the parity bits; a power of two.
_PARITY_WORDS = 16

_ODD = np.random.default_rng(1).integers(0, 2 ** 63, size=(2, REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles, A-Z as lower case.

    Fewer than three words are one shingle; without a word the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(ids))
    runs = np.full(len(ids) - span + 1, span, np.uint64)
    for i in range(span):
        runs = _scrambled(runs + ids[i:i + len(runs)]) * np.uint64(0xD1342543DE82EF95)
    runs.sort()
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, one row a set; those of an empty set are 0."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    filled = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
    sizes = np.array([len(sets[i]) for i in filled], dtype=np.int64)
    # A few sets at a time, so that their hashes stay in the processor's cache.
    part = np.cumsum(sizes) // _HASHES_AT_ONCE
    for rows in (filled[part == k] for k in np.unique(part)):
        hashes = np.concatenate([sets[i] for i in rows])
        starts = np.cumsum([0, *(len(sets[i]) for i in rows)])[:-1]
        mixed, least = np.empty_like(hashes), np.empty((len(rows), REGISTERS))
        for r, (factor, shift) in enumerate(_ODD.T):
            np.multiply(hashes, factor, out=mixed)
            mixed += shift
            least[:, r] = np.minimum.reduceat(mixed, starts)
        waits = -np.log1p(-(least + 0.5) / 2.0 ** 64) / _RATE
        out[rows] = np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, _LARGEST_REGISTER)
    return out


def parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words a set; each hash flips the bit that its highest bits name."""
    width = _PARITY_WORDS * 64
    shift = np.uint64(64 - width.bit_length() + 1)
    flips = np.zeros((len(sets), width), np.uint8)
    for row, hashes in zip(flips, sets):
        row[:] = np.bincount((hashes >> shift).astype(np.int64), minlength=width) & 1
    return np.packbits(flips, axis=1).view(np.int64)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band for each row of registers."""
    bands = registers.reshape(len(registers), BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_REGISTERS):
        keys = _scrambled(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys


def _log_likelihood(similarity: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray,
                    greater: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Of the Jaccard similarity, given how many registers are greater and less."""
    u, v = sizes / (sizes + other_sizes), other_sizes / (sizes + other_sizes)

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - v * similarity), chance(v - u * similarity)
    tiny = 1e-12
    return (greater * np.log(up + tiny) + less * np.log(down + tiny)
            + (REGISTERS - greater - less) * np.log(np.maximum(1 - up - down, 0) + tiny))


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether each pair of register rows leaves the similarity limit likely enough."""
    greater, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    n, m = sizes.astype(float)[:, None], other_sizes.astype(float)[:, None]
    most = np.minimum(n, m) / np.maximum(n, m)
    limit = SIMILAR_PERCENT / 100
    grid = _log_likelihood(np.linspace(0, 1, 101)[None, :] * most, n, m, greater, less)
    above = limit + np.linspace(0, 1, 16)[None, :] * np.maximum(most - limit, 0)
    similar = _log_likelihood(above, n, m, greater, less)
    return (most[:, 0] >= limit) & (similar.max(axis=1) + UNLIKELY >= grid.max(axis=1))


def _sketched(documents: DataFrame) -> DataFrame:
    """Size, fingerprint, registers, their lowest bits, parity bits and band keys of every text's set.

    ``row`` tells rows apart that share a doc_id.
    """
    @F.pandas_udf("n long, print binary, registers binary, brief array<long>, parity array<long>, keys array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(t) for t in texts]
        registers = registers_of(sets)
        low = np.zeros((len(sets), _BRIEF_WORDS * 64), np.uint8)
        low[:, :REGISTERS] = registers & 1
        return pd.DataFrame({
            "n": [len(s) for s in sets], "print": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "registers": [r.tobytes() for r in registers],
            "brief": list(np.packbits(low, axis=1).view(np.int64)), "parity": list(parity_bits(sets)),
            "keys": list(band_keys(registers).view(np.int64))})

    return stored(documents.select("doc_id", sketch("text").alias("s")).select(
        "doc_id", "s.*", F.monotonically_increasing_id().alias("row")), "set-sketches")


def _confirmed(pairs: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar: first by likelihood, then by their full sets."""
    @F.pandas_udf(T.BooleanType())
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        rows = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
        return pd.Series(may_be_similar(*rows, n_a.to_numpy(), n_b.to_numpy()))

    def ends(of: DataFrame) -> DataFrame:
        return checked_broadcast(of.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    # Only texts that are in a pair are moved.
    pairs = stored(pairs, "met-pairs")
    if pairs.isEmpty():
        return pairs
    sketches = sketches.join(ends(pairs), "doc_id", "left_semi")
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"),
                                           F.col("registers").alias(f"r_{end}")), end)
    near = stored(pairs.where(likely("r_a", "r_b", "n_a", "n_b")).select("a", "b", "n_a", "n_b"), "likely-pairs")

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t).view(np.int64) for t in texts], dtype=object)

    sets = stored(documents.join(ends(near), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .select("doc_id", shingles("text").alias("set")), "full-sets")
    for end in ("a", "b"):
        near = near.join(sets.select(F.col("doc_id").alias(end), F.col("set").alias(f"set_{end}")), end)
    near = near.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return stored(near.where(100 * F.col("common") >= SIMILAR_PERCENT * union).select("a", "b"), "similar-pairs")


def _shared_bands(entries: DataFrame) -> DataFrame:
    """Entries of each band key that two or more have, in a random but repeatable order.

    ``place`` runs from 0 to the number of entries, so about w entries of every
    band lie within w of its start, however many it has.
    """
    offered = entries.select(F.explode("keys").alias("key"), F.col("doc_id").alias("entry"))
    sizes = offered.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    # An entry draws the same number in all bands, so few entries come first anywhere.
    draw = F.shiftrightunsigned(F.xxhash64("entry"), 12) / F.lit(2.0 ** 52)
    # Most keys are of one entry only, so the sketches join those that are left.
    shared = stored(offered.join(sizes, "key").withColumn("place", draw * F.col("size")), "shared-keys")
    return stored(shared.join(entries.select(F.col("doc_id").alias("entry"), "n", "brief", "parity"), "entry"),
                  "shared-bands")


def _worth_comparing() -> Column:
    def apart(name: str, words: int) -> Column:
        return sum(F.bit_count(F.col(name)[i].bitwiseXOR(F.col(f"hub_{name}")[i])) for i in range(words))

    alike = 100 * F.least("n", "hub_n") >= SIMILAR_PERCENT * F.greatest("n", "hub_n")
    # similar: 100 * common >= p * union, with difference = union - common
    close = (100 + SIMILAR_PERCENT) * apart("parity", _PARITY_WORDS) <= (
        100 - SIMILAR_PERCENT) * (F.col("n") + F.col("hub_n"))
    return alike & (apart("brief", _BRIEF_WORDS) <= _BRIEF_DIFFERENCE) & close


def sketched_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``documents``.

    ``component_id`` is the least doc_id that a chain of similar texts leads
    to, and ``kept`` marks the row that has it. Texts without a word, and NULL,
    are similar to nothing. Rows that share a doc_id are expected to share
    their text; a row without one is in no group and not kept. Other columns
    are ignored.
    """
    documents = wide_rows(documents.select("doc_id", "text"))
    sketches = _sketched(documents)
    filled = sketches.where("n > 0 and doc_id is not null")
    equal = stored(filled.groupBy("print").agg(F.min(F.struct("doc_id", "row")).alias("first")).select(
        "print", F.col("first.doc_id").alias("entry"), F.col("first.row").alias("entry_row")), "equal-sets")
    copies = checked_broadcast(filled.select("row", "print").join(equal, "print")
                               .where("row != entry_row").select("row"))
    single = filled.join(copies, "row", "left_anti")
    bands = _shared_bands(single)

    groups = documents.sparkSession.createDataFrame([], bands.select(
        F.col("entry").alias("node"), F.col("entry").alias("component")).schema)
    start, end = 0, 2
    while True:
        state = bands.where(F.col("size") > start).join(
            groups.withColumnRenamed("node", "entry"), "entry", "left").withColumn(
            "component", F.coalesce("component", "entry"))
        if start:
            split = state.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            state = stored(state.join(split.where("low != high").select("key"), "key", "left_semi"), "open-bands")
            bands = state.drop("component")
        if state.isEmpty():
            break
        hubs = state.where(F.col("place").between(start, end) & (F.col("place") < end)).select("key", *(
            F.col(c).alias(f"hub_{c}") for c in ("entry", "n", "brief", "parity", "place", "component")))
        met = state.join(hubs, "key").where(
            (F.struct("place", "entry") > F.struct("hub_place", "hub_entry"))
            & (F.col("component") != F.col("hub_component")) & _worth_comparing())
        found = _confirmed(met.select(F.least("entry", "hub_entry").alias("a"),
                                      F.greatest("entry", "hub_entry").alias("b")).distinct(), single, documents)
        if not found.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = stored(connected_components(known.unionByName(found)), "components")
        start, end = end, end * 16

    names = equal.drop("entry_row").join(groups.withColumnRenamed("node", "entry"), "entry", "left").select(
        "print", F.coalesce("component", "entry").alias("component_id"))
    return sketches.select("doc_id", F.col("n").alias("n_shingles"), "print").join(names, "print", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
