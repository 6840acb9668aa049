"""Exact top-k search by inner product over integer vectors.

Vectors are held column by column. For each query the inner product is summed
over one block of dimensions after the other. What the remaining dimensions
can still add is at most the product of the two remaining norms, so vectors
that cannot reach the query's k-th best score any more are dropped and the
survivors compacted before the next block. Every task keeps only its best k
rows per query; those are merged per query afterwards.

Vectors and queries are written to the shared working folder, the queries in
blocks of about ``block`` rows. Each task reads one file of vectors and one block, so neither memory nor the plan grows with the number of queries, and
the driver handles only file names.

Defined results: null vectors and vectors with null or non-finite components
take no part. Vectors are compared only with vectors of the same length. Rows
that carry the query's own id are no candidates; other repeated rows each take
a rank. An id that occurs twice among the queries is asked once, with the
vector that sorts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.llm.common import open_path, stored

BATCH_ROWS = 10_000
QUERY_BLOCK = 2048
DIMENSIONS = 16
RESULT = "query_id long, vec_id long, score long"


def scaled_integers(vector: Column, scale: int = 1024) -> Column:
    """Each component as ``floor(scale * x)``; null if any is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x.cast("double")) == F.lit(float("inf"))))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def remaining_norms(columns: np.ndarray) -> list[np.ndarray]:
    """Norms over the dimensions from each block's start to the end."""
    squares = (columns ** 2).cumsum(axis=0)
    total = squares[-1]
    return [np.sqrt(np.maximum(total - (squares[a - 1] if a else 0), 0))
            for a in range(0, len(columns), DIMENSIONS)] + [np.zeros(columns.shape[1])]


class Best:
    """The best k rows of each query seen so far in one task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, vectors, k
        self.rest = remaining_norms(vectors.T)
        self.scores = [np.empty(0) for _ in ids]
        self.rows = [np.empty(0, dtype=np.int64) for _ in ids]

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        rest = remaining_norms(columns)
        starts = range(0, len(columns), DIMENSIONS)
        for group in range(0, len(self.ids), 256):
            first = self.queries[group:group + 256, :DIMENSIONS] @ columns[:DIMENSIONS]
            for q in range(group, min(group + 256, len(self.ids))):
                floor = self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf
                alive, total = np.flatnonzero(ids != self.ids[q]), first[q - group]
                total = total[alive]
                for b, start in enumerate(starts):
                    if b:
                        total = total + self.queries[q, start:start + DIMENSIONS] \
                            @ columns[start:start + DIMENSIONS, alive]
                    most = self.rest[b + 1][q] * rest[b + 1][alive]
                    keep = total + most * (1 + 1e-9) + 1e-3 >= floor
                    alive, total = alive[keep], total[keep]
                self._merge(q, total, ids[alive])

    def _merge(self, q: int, scores: np.ndarray, rows: np.ndarray) -> None:
        scores = np.concatenate([self.scores[q], scores])
        rows = np.concatenate([self.rows[q], rows])
        if len(scores) > 8 * self.k:
            near = scores >= np.partition(scores, -self.k)[-self.k]
            scores, rows = scores[near], rows[near]
        order = np.lexsort((rows, -scores))[:self.k]
        self.scores[q], self.rows[q] = scores[order], rows[order]


def matrices(path: str):
    """The vectors of a written file as (ids, one row per vector), by length."""
    store, name = open_path(path)
    with store.open_input_file(name) as handle:
        for batch in pq.ParquetFile(handle).iter_batches(BATCH_ROWS, columns=["vec_id", "vector"]):
            vectors = batch.column("vector")
            sizes, ids = np.diff(vectors.offsets.to_numpy()), batch.column("vec_id").to_numpy()
            flat, ends = vectors.flatten().to_numpy().astype(float), np.cumsum(sizes)
            for n in np.unique(sizes):
                at = np.flatnonzero(sizes == n)
                yield ids[at], flat[(ends[at] - n)[:, None] + np.arange(n)]


def _search(k: int):
    def search(batches):
        for batch in batches:
            for file, block in zip(*(column.to_pylist() for column in batch.columns)):
                queries: dict[int, list] = {}
                for ids, vectors in matrices(block):
                    queries.setdefault(vectors.shape[1], []).append((ids, vectors))
                best = {n: Best(np.concatenate([i for i, _ in q]), np.concatenate([v for _, v in q]), k)
                        for n, q in queries.items()}
                for ids, vectors in matrices(file):
                    if vectors.shape[1] in best:
                        best[vectors.shape[1]].add(ids, np.ascontiguousarray(vectors.T))
                for found in best.values():
                    sizes = [len(r) for r in found.rows]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(found.ids, sizes)), pa.array(np.concatenate(found.rows)),
                        pa.array(np.concatenate(found.scores).astype(np.int64))],
                        names=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
          vector: str = "embedding", block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query, ties to smaller ids.

    ``vector`` holds integers below about 2**20. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()
                           & (F.size(vector) > 0))
    rows = usable.select(F.col(vec_id).cast("long").alias("vec_id"),
                         F.col(vector).cast("array<long>").alias("vector"))
    queries = (usable.where(is_query).groupBy(F.col(vec_id).cast("long").alias("vec_id"))
               .agg(F.min(F.col(vector).cast("array<long>")).alias("vector")))
    files, queries = stored(rows, "vectors").inputFiles(), stored(queries, "queries")
    blocks = stored(queries.repartition(1 + queries.count() // block), "query-blocks").inputFiles()
    pairs = (vectors.sparkSession.createDataFrame([(f,) for f in files], "file string")
             .select("file", F.explode(F.array(*map(F.lit, blocks)).cast("array<string>")).alias("block")))
    found = pairs.repartition(max(1, len(files) * len(blocks))).mapInArrow(_search(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
