"""Clusters integer vectors around centroids with exact nearest-centroid search.

The search is the equal-average equal-variance one: centroids are sorted by
the mean of their components. From the place of a vector's own mean the scan
goes outward. A centroid can only be nearer than the best one so far if both
its mean and its deviation from the mean are close enough to the vector's,
because the squared distance is at least ``k (m - m')^2 + (s - s')^2`` for
vectors of ``k`` components with means ``m``, ``m'`` and norms ``s``, ``s'``
around them. Only centroids that pass get their distance computed, in whole
numbers; of equally near ones the smallest number wins.

Each round every task sends one sum of vectors per centroid, which Spark adds
up, so the driver sees nothing but centroids. The means are exact floors.

Defined results: null vectors, vectors with null or non-finite components and
vectors of another length take no part, nor do those with components beyond
2**27, whose distances would not fit 64 bits. Repeated rows count one by one.
With fewer vectors than centroids there are fewer centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27
BATCH = 4096


class NearestCentroid:
    """Centroids ordered by mean, searched for many vectors at a time."""

    def __init__(self, centroids: np.ndarray):
        means = centroids.mean(axis=1)
        self.numbers = np.argsort(means, kind="stable")
        self.centroids, self.means = centroids[self.numbers], means[self.numbers]
        self.norms = np.sqrt(((self.centroids - self.means[:, None]) ** 2).sum(axis=1))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        size, count = vectors.shape[1], len(self.means)
        means = vectors.mean(axis=1)
        norms = np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), count)
        above = np.searchsorted(self.means, means)
        below = above - 1
        active = np.arange(len(vectors))
        while len(active):
            up, down = above[active], below[active]
            gap_up = np.where(up < count, self.means[np.minimum(up, count - 1)] - means[active], np.inf)
            gap_down = np.where(down >= 0, means[active] - self.means[np.maximum(down, 0)], np.inf)
            go_up = gap_up <= gap_down
            at, gap = np.where(go_up, up, down), np.minimum(gap_up, gap_down)
            # Bounds are shortened a little, so that rounding rejects nothing.
            by_mean = size * gap ** 2 * (1 - 1e-9) - 1e-3
            near = by_mean <= best[active]
            active, at, by_mean, go_up = active[near], at[near], by_mean[near], go_up[near]
            above[active[go_up]] += 1
            below[active[~go_up]] -= 1
            by_norm = (norms[active] - self.norms[at]) ** 2 * (1 - 1e-9) - 1e-3
            try_at = by_mean + by_norm <= best[active]
            rows, at = active[try_at], at[try_at]
            distance = ((vectors[rows] - self.centroids[at]) ** 2).sum(axis=1)
            nearer = (distance < best[rows]) | ((distance == best[rows])
                                                & (self.numbers[at] < number[rows]))
            best[rows[nearer]], number[rows[nearer]] = distance[nearer], self.numbers[at[nearer]]
        return number, best


def usable_vectors(vectors: DataFrame, size: int, vec_id: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """Ids and vectors of ``size`` whole numbers."""
    whole = F.col(vector).cast("array<long>")
    fits = F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return vectors.where(F.col(vector).isNotNull()).select(
        F.col(vec_id).alias("vec_id"), whole.alias("vector")).where((F.size("vector") == size) & fits)


def _matrices(batches: Iterator[pa.RecordBatch], size: int):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, size)


def first_centroids(vectors: DataFrame, count: int, order: Column) -> np.ndarray:
    """The vectors that come first in ``order``."""
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the exact floored mean of its vectors, if it has any."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums = NearestCentroid(centroids), np.zeros((count, size + 1), dtype=np.int64)
        for _, matrix in _matrices(batches, size):
            number, _ = nearest.search(matrix)
            np.add.at(sums[:, :size], number, matrix)
            sums[:, size] += np.bincount(number, minlength=count)
        used = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "sums": list(sums[used])})

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, sums array<long>")
    totals = (parts.select("cluster", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
              .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sums")))
    moved = centroids.copy()
    for row in totals.collect():
        *sums, n = (int(s["total"]) for s in row["sums"])
        moved[row["cluster"]] = [s // n for s in sums]
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, the number of the nearest centroid and the squared distance to it."""
    size = centroids.shape[1]
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids).search
        for part, matrix in _matrices(batches, size):
            number, distance = search(matrix)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "vector").mapInArrow(
        nearest, f"vec_id {id_type}, cluster int, distance long")


def fit_centroids(vectors: DataFrame, order: Column, count: int = 16, rounds: int = 3) -> np.ndarray:
    """Start from the first ``count`` vectors in ``order`` and move them ``rounds`` times."""
    centroids = first_centroids(vectors, count, order)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    return centroids
