"""Reports over a whole data folder against brute force on the same tables."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from refillwise.llm import reports
from tests.llm.test_phrases import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_collocation_report(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text", "source").collect()
    assert sorted(map(tuple, reports.collocation_report(spark, folder).collect())) == brute_force(docs, 2000)


def test_mixture_report(spark, folder):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = reports.mixture_report(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(docs) and len(rows) == len(docs)
    by_source = defaultdict(list)
    for r in rows:
        by_source[docs[r["doc_id"]]["source"]].append(r)
    assert sum(r[0]["target"] for r in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for mine in by_source.values():
        assert mine[0]["source_size"] == sum(r["size"] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= max(r["size"] for r in mine)


def test_vector_clusters(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    kept = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in rows
            if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    ids = sorted(kept)
    vectors = np.array([kept[i] for i in ids])
    first = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = np.array([kept[i] for i in first])
    for step in range(4):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = distances.argmin(axis=1), distances.min(axis=1)
        for c in set(number.tolist()) if step < 3 else ():
            mine = vectors[number == c]
            centroids[c] = mine.sum(axis=0) // len(mine)
    want = {(i, int(c), int(d), int(distance[number == c].sum()), int(distance.sum()),
             hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for i, c, d in zip(ids, number, distance)}
    assert set(map(tuple, reports.vector_clusters(spark, folder).collect())) == want
