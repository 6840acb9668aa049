"""Centroid clustering against comparing every vector with every centroid."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from refillwise.llm import clusters

SCHEMA = "vec_id long, embedding array<long>, cluster string"


def brute_force(vectors, centroids):
    distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread,count", [(2, 16), (40, 16), (40, 200), (100_000, 5)])
def test_search_equals_comparing_all(spread, count):
    rng = np.random.default_rng(spread + count)
    vectors = rng.integers(-spread, spread, (3000, 8)) + rng.integers(-3, 3, (3000, 1)) * spread
    centroids = np.concatenate([vectors[:count - 1], vectors[:1]])
    number, distance = clusters.NearestCentroid(centroids).search(vectors)
    want = brute_force(vectors, centroids)
    assert (number == want[0]).all() and (distance == want[1]).all()


def test_rounds_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-64, 64, (900, 6))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [1, 2], "x"), (1002, [None] * 6, "x"), (1003, [1 << 40] * 6, "x")]
    frame = clusters.usable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), 6)
    assert frame.count() == 900
    centroids = vectors[:16].copy()
    for _ in range(3):
        number, _ = brute_force(vectors, centroids)
        for c in set(number.tolist()):
            mine = vectors[number == c]
            centroids[c] = mine.sum(axis=0) // len(mine)
    fitted = clusters.fit_centroids(frame, F.col("vec_id"))
    assert (fitted == centroids).all()
    number, distance = brute_force(vectors, centroids)
    got = sorted(map(tuple, clusters.assign(frame, fitted).collect()))
    assert got == [(i, *x) for i, x in enumerate(zip(number.tolist(), distance.tolist()))]


def test_no_vectors_give_no_centroids(spark):
    assert len(clusters.fit_centroids(clusters.usable_vectors(spark.createDataFrame([], SCHEMA), 6), F.col("vec_id"))) == 0
