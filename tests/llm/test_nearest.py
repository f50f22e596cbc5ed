"""Graph search against comparing every pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketstar.llm import nearest, queries

SCHEMA = "vec_id long, embedding array<float>, shard string, score int"
BATCH = pa.schema([("dims", pa.int32()), ("shard", pa.int32()), ("query_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64()))])


def all_pairs(vectors: dict[int, np.ndarray], asked, k):
    ids = np.array(sorted(vectors))
    table = np.stack([vectors[i] for i in ids]).astype(np.float64)
    for q in asked:
        score = (table * vectors[q].astype(np.float64)).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
        yield q, [(int(ids[j]), float(score[j])) for j in order]


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_recall(spark, clustered):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, (6000, 1))  # lengths differ
    if clustered:
        table[:2000] = table[0] + rng.normal(size=(2000, 24)) * 1e-3
    vectors = dict(enumerate(table.astype(np.float32)))
    rows = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in vectors.items()], SCHEMA)
    got = found(nearest.nearest(rows, F.col("vec_id") % 20 == 0))
    want = dict(all_pairs(vectors, range(0, 6000, 20), 20))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    scores = [{i: s for i, s in want[q]} for q in want]
    hits = sum(len(set(dict(got[q])) & set(s)) for q, s in zip(want, scores))
    assert hits >= 0.95 * 20 * len(want)
    assert all(math.isclose(s, float((table[q].astype(np.float32).astype(float) * vectors[i].astype(float)).sum()), rel_tol=1e-12, abs_tol=1e-12) for q in list(got)[:20] for i, s in got[q])


def test_equal_vectors_are_ranked_by_id(spark):
    rows = [(i, [1.0, 2.0], "x", 1) for i in range(60)] + [(100 + i, [0.5, float(i)], "x", 1) for i in range(4)]
    got = found(nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 101), k=5))
    assert got == {0: [(103, 6.5), (1, 5.0), (2, 5.0), (3, 5.0), (4, 5.0)], 101: [(103, 3.25), (0, 2.5), (1, 2.5), (2, 2.5), (3, 2.5)]}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [2.0, 1.0]), (7, [2.0, 1.0]),
            (None, [1.0, 1.0]), (20, [1.0, 1.0, 1.0]), (40, [1.0]), (60, [3.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert found(nearest.nearest(table, F.col("vec_id") % 20 == 0)) == {0: [(7, 2.0)], 40: [(60, 3.0)], 60: [(40, 3.0)]}
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_recall_on_all_embeddings(spark, sf001):
    rows = queries.read(spark, sf001, "embeddings").collect()
    vectors = {r.vec_id: np.array(r.embedding, np.float32) for r in rows}
    got = {}
    for r in queries.nearest_vectors(spark, os.path.join(sf001, "")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = list(all_pairs(vectors, [i for i in vectors if i % 20 == 0], 20))
    assert sum(len(got[q] & set(dict(near))) for q, near in want) >= 0.95 * 20 * len(want)


def test_a_task_holds_one_batch_of_queries(monkeypatch):
    """Queries are answered as they arrive: none of a later batch is read before an earlier one has its results."""
    monkeypatch.setattr(nearest, "STEP_BYTES", 2_000_000)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 4))
    read = []

    def batches():
        nodes = [{"dims": 4, "shard": 0, "query_id": None, "vector": v.tolist(), "ids": [i]} for i, v in enumerate(vectors)]
        yield pa.RecordBatch.from_pylist(nodes[:200], BATCH)
        yield pa.RecordBatch.from_pylist(nodes[200:], BATCH)
        for start in range(0, 300, 100):
            read.append(start)
            yield pa.RecordBatch.from_pylist([{"dims": 4, "shard": 0, "query_id": i, "vector": vectors[i].tolist(), "ids": None} for i in range(start, start + 100)], BATCH)

    got = {}
    for found in nearest._search_shards(np.float64, 3, 64)(batches()):
        assert set(found["query_id"].to_pylist()) <= set(range(read[-1], read[-1] + 100))
        for r in found.to_pylist():
            got.setdefault(r["query_id"], []).append(r["id"])
    want = {q: [i for i, _ in near] for q, near in all_pairs(dict(enumerate(vectors)), range(300), 3)}
    assert got.keys() == want.keys() and sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.95 * 3 * 300


def test_long_vectors_make_smaller_shards():
    assert nearest.shard_count(50_000, 64) < nearest.shard_count(50_000, 4096)
    assert -(-10**8 // nearest.shard_count(10**8, 1024)) * 8 * 1024 <= nearest.SHARD_BYTES
