"""Recall and scores of the neighbour search against comparing all vectors."""

import os
import tracemalloc

import numpy as np
import pytest

from hemaflow.llm import neighbours
from hemaflow.llm.neighbours import fit_centroids, nearest_neighbours


def brute_force(rows, count=5):
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v]
    rows = sorted((i, v) for i, v in rows if np.isfinite(v).all() and v.any())
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {}
    for at in np.flatnonzero(ids % 50 == 0):
        scores = (unit * unit[at]).sum(axis=1).round(12)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[at]][:count]
        nearest[int(ids[at])] = [(int(ids[j]), scores[j]) for j in order]
    return nearest


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_stored_vectors(spark, data_dir, scale):
    vectors = spark.read.parquet(os.path.join(data_dir, scale, "embeddings.parquet")).dropDuplicates(["vec_id"])
    truth = brute_force([(r.vec_id, r.embedding) for r in vectors.collect()])
    got = {}
    for r in sorted(nearest_neighbours(vectors, "vec_id % 50 = 0").collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == truth.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in truth.items())
    assert hits >= 0.9 * sum(map(len, truth.values()))


def test_equal_vectors_and_invalid_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(300 + i, [1.0, float(i)]) for i in range(9)]
    rows += [(400, None), (450, [0.0, 0.0]), (500, [nan, 1.0]), (550, [inf, 1.0]), (600, [None, 1.0]), (650, []), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in sorted(nearest_neighbours(df, "vec_id % 50 = 0").collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in near] for q, near in brute_force(rows).items()}
    assert nearest_neighbours(df.limit(0), "true").collect() == []
    assert nearest_neighbours(df.where("vec_id = 0"), "true").collect() == []


def test_searches_reach_every_cluster():
    rnd = np.random.default_rng(1)
    middles = np.repeat(rnd.normal(size=(40, 48)), 125, axis=0)
    vectors = rnd.permutation(middles + 0.7 * rnd.normal(size=middles.shape))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = fit_centroids(vectors, 400_000)
    assert len(centroids.points) == 1_000
    at, lists = centroids.lists_of(vectors)
    asked = range(1_000, 1_400)
    alike = vectors[asked] @ vectors.T
    alike[np.arange(len(asked)), asked] = -2
    found = [np.isin(lists[at == near], centroids.search(vectors[q])).any() for q, near in zip(asked, alike.argmax(axis=1), strict=True)]
    assert np.mean(found) >= 0.9


def test_fitting_never_holds_all_distances():
    vectors = np.random.default_rng(3).normal(size=(10_000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    centroids = fit_centroids(vectors, 2_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(centroids.points) == 4_096
    assert peak < 8 * len(vectors) * len(centroids.points)


def test_vectors_far_from_all_others_get_every_result(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 2)
    vectors = np.eye(11)[np.r_[3:11, np.zeros(400, int)]]
    vectors[8:, :3] = np.random.default_rng(2).normal(size=(400, 3))
    rows = list(enumerate(vectors.tolist()))
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id < 8")
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(range(8), 5)
