"""Approximate neighbours against all exact inner products."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.llm.neighbours import nearest

KIND = "vec_id long, embedding array<float>, score string"


def brute(vectors: dict, query: int, k: int) -> list:
    scores = [(-sum(float(a) * float(b) for a, b in zip(v, vectors[query], strict=True)), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(scores)[:k]]


def test_recall_with_differing_lengths(spark):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(900, 16)) * rng.uniform(0.5, 1.5, (900, 1))).astype(np.float32)
    vectors = {i: v.tolist() for i, v in enumerate(points)}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], KIND)
    rows = nearest(table, table.filter("vec_id % 20 = 0"), 10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - float(points[r["query_id"]].astype(float) @ points[r["vec_id"]].astype(float))) < 1e-9
    hits = sum(len(set(found.get(q, [])) & set(brute(vectors, q, 10))) for q in range(0, 900, 20))
    assert hits >= 0.9 * 450


def test_recall_beside_tight_clusters(spark):
    """Most vectors lie close together; the others' neighbours are much farther away."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 24))
    points = np.concatenate([np.repeat(centres, 200, axis=0) + 0.02 * rng.normal(size=(1600, 24)), rng.normal(size=(400, 24))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(points)], KIND)
    found = {}
    for r in nearest(table, table.filter("vec_id >= 1600 and vec_id % 10 = 0"), 10).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    queries = range(1600, 2000, 10)
    scores = points @ points.T - 9 * np.eye(len(points))
    hits = sum(len(found.get(q, set()) & set(np.argsort(-scores[q])[:10].tolist())) for q in queries)
    assert all(len(found.get(q, ())) == 10 for q in queries) and hits >= 0.9 * 400


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [0.6, 0.8, 0.0]) for i in range(60)]
    rows += [(100, None), (101, [0.0, 0.0, 0.0]), (102, [float("nan"), 1.0, 0.0]), (103, [None, 1.0, 0.0]), (None, [1.0, 0.0, 0.0]), (104, [float("inf"), 1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], KIND)
    found = nearest(table, table.filter("vec_id in (0, 7, 100, 102)"), 5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, i) for i in (1, 2, 3, 4, 5)] + [(7, i) for i in (0, 1, 2, 3, 4)]
    few = table.filter("vec_id < 3")
    assert nearest(few, few, 5).count() == 6
    assert nearest(table.limit(0), table, 5).count() == 0


@pytest.mark.parametrize("count", [2, 3, 18, 21, 22])
def test_few_vectors_in_opposite_directions(spark, count):
    vectors = {i: [(-1.0) ** i * (1 + i % 3), 0.1 * i, 1.0 - i % 2] for i in range(count)}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], KIND)
    found = nearest(table, table).orderBy("query_id", "rank").collect()
    assert len(found) == count * min(20, count - 1)
    assert [r["vec_id"] for r in found if r["query_id"] == 1] == brute(vectors, 1, 20)
