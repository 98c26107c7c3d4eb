"""Centroid clustering of integer vectors by a Shallot search.

Every vector remembers its centroid, the second-nearest one, an upper bound for
its distance to the first and a lower bound for that to any other. When the
centroids move, the bounds move by as much; while the upper one stays below the
lower one, the vector keeps its centroid unseen. Otherwise the search starts
from the closer of the two remembered centroids and visits that one's
neighbours in order of distance. A centroid can only matter within the distance
to the start plus that to the second-best one found so far, so this ball
shrinks as the search finds better ones. Distances are compared as integers;
floating-point numbers only decide what may be skipped, with a margin.

Each pass writes vectors and bounds as a table. Spark adds up the members of a
cluster before any shuffle, and only centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.store import stored

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256

# Components are held within this, so that squared distances fit 64 bits.
LARGEST_COMPONENT = 1 << 27

_MARGIN = 1e-9
_FAR = np.iinfo(np.int64).max


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest_two(vectors: np.ndarray, centroids: np.ndarray, first: np.ndarray,
                second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second-nearest centroid of each vector, and the squared distances.

    ``first`` and ``second`` are guesses; equal ones stand for a single guess.
    Of centroids at the same distance the smaller number comes first. With a
    single centroid the second one is that, too, infinitely far away.
    """
    between = np.array([_squared(centroids, c) for c in centroids])
    order = np.argsort(between, axis=1, kind="stable")
    reach = np.sqrt(np.take_along_axis(between, order, axis=1).astype(float)) * (1 - _MARGIN)

    best, best_d = first.copy(), _squared(vectors, centroids[first])
    other, other_d = second.copy(), _squared(vectors, centroids[second])
    other_d[first == second] = _FAR
    swap = (other_d < best_d) | ((other_d == best_d) & (other < best))
    best[swap], other[swap] = other[swap], best[swap]
    best_d[swap], other_d[swap] = other_d[swap], best_d[swap]

    start, start_d = best.copy(), np.sqrt(best_d.astype(float))
    rows = np.arange(len(vectors))
    for step in range(len(centroids)):
        ball = start_d[rows] + np.sqrt(other_d[rows].astype(float))
        rows = rows[reach[start[rows], step] <= ball * (1 + _MARGIN)]
        if not len(rows):
            break
        seen = order[start[rows], step]
        fresh = rows[(seen != best[rows]) & (seen != other[rows])]
        seen = order[start[fresh], step]
        d = _squared(vectors[fresh], centroids[seen])
        wins = (d < best_d[fresh]) | ((d == best_d[fresh]) & (seen < best[fresh]))
        places = ~wins & ((d < other_d[fresh]) | ((d == other_d[fresh]) & (seen < other[fresh])))
        won = fresh[wins]
        other[won], other_d[won] = best[won], best_d[won]
        best[won], best_d[won] = seen[wins], d[wins]
        other[fresh[places]], other_d[fresh[places]] = seen[places], d[places]
    return best, other, best_d, other_d


def _assigned(state: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``state`` after its vectors have met ``centroids``, which lay at ``before``."""
    moved = np.zeros(len(centroids)) if before is None else np.sqrt(
        _squared(centroids, before).astype(float)) * (1 + _MARGIN)
    # How far any centroid but the own one has moved at most.
    others = np.array([np.delete(moved, i).max(initial=0.0) for i in range(len(moved))])
    names = state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(
                batch.num_rows, -1)
            cluster, near, upper, lower = (
                batch.column(c).to_numpy(zero_copy_only=False).copy()
                for c in ("cluster", "near", "upper", "lower"))
            upper += moved[cluster]
            lower -= others[cluster]
            open_ = np.flatnonzero(upper >= lower)
            upper[open_] = np.sqrt(_squared(vectors[open_], centroids[cluster[open_]]).astype(float)) * (1 + _MARGIN)
            open_ = open_[upper[open_] >= lower[open_]]
            best, other, best_d, other_d = nearest_two(
                vectors[open_], centroids, cluster[open_], near[open_])
            cluster[open_], near[open_] = best, other
            upper[open_] = np.sqrt(best_d.astype(float)) * (1 + _MARGIN)
            lower[open_] = np.sqrt(other_d.astype(float)) * (1 - _MARGIN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(near),
                 pa.array(upper), pa.array(lower),
                 pa.array(_squared(vectors, centroids[cluster]))], names=names)

    return stored(state.mapInArrow(assign, state.schema), "clustered-vectors")


def _whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors of the right length with only finite components, as integers."""
    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST_COMPONENT), F.least(
            F.lit(LARGEST_COMPONENT), F.floor(x.cast("double") * scale))).cast("int")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    kept = (F.size("embedding") == dimensions) & F.forall("embedding", finite)
    return vectors.where(F.coalesce(kept, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("vector"))


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid of every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Rows whose vector is NULL, has another length or a component that is NULL
    or not finite are left out. Components are multiplied by ``scale`` and
    rounded down; beyond 2^27 they count as 2^27. The first centroids are the
    vectors whose ids hash lowest with ``seed``; fewer vectors give fewer
    centroids, and none an empty result. Repeated rows count each time. A sum
    of distances beyond 64 bits is NULL.
    """
    first = _whole_vectors(vectors, dimensions, scale).select(
        "vec_id", "vector", F.lit(0).cast("long").alias("cluster"), F.lit(0).cast("long").alias("near"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance"))
    state = stored(first, "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    seeds = state.where("vec_id is not null").orderBy(drawn, "vector").limit(centroids).select("vector").collect()
    if not seeds:
        seeds = state.orderBy("vector").limit(centroids).select("vector").collect()
    at = np.array([row["vector"] for row in seeds], dtype=np.int64).reshape(-1, dimensions)
    before = None
    for _ in range(rounds if len(at) else 0):
        state = _assigned(state, at, before)
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(
            F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dimensions))).collect()
        before, at = at, at.copy()
        for row in sums:
            at[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
    if len(at):
        state = _assigned(state, at, before)

    spread = state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()
    total = sum(int(row["s"]) for row in spread)

    def long_or_null(n: int) -> int | None:
        return n if n < 2 ** 63 else None

    summary = state.sparkSession.createDataFrame(
        [(row["cluster"], long_or_null(int(row["s"])), long_or_null(total), at[row["cluster"]].tolist())
         for row in spread],
        "cluster long, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(summary), "cluster").select(
        "vec_id", F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", "centroid")
