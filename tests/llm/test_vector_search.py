"""Nearest neighbours, against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import vector_search
from rivulet.llm.vector_search import balanced_partitions, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(ids, vectors, queries, k=20):
    out = {}
    for i in queries:
        scores = (vectors * vectors[ids == i][0]).sum(axis=1)
        ranked = sorted((-s, j) for s, j in zip(scores.tolist(), ids.tolist()) if j != i)[:k]
        out[i] = [(j, -s) for s, j in ranked]
    return out


def answers(out):
    found = {}
    for r in sorted(out.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert all([x[0] for x in rows] == list(range(1, len(rows) + 1)) for rows in found.values())
    return {i: [x[1:] for x in rows] for i, rows in found.items()}


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (300, 10)).astype(np.float32)
    vectors[50:200] = vectors[50]  # more copies than neighbours: the smallest ids come first
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [0.0] * 10, "x"), (1040, [None] * 10, "x"), (1060, [float("nan")] * 10, "x"), (1080, [1.0], "x")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = answers(nearest_vectors(docs, F.col("vec_id") % 20 == 0))
    expected = plain(np.arange(300), vectors.astype(float), range(0, 300, 20))
    assert {i: [j for j, _ in x] for i, x in got.items()} == {i: [j for j, _ in x] for i, x in expected.items()}
    assert all(np.allclose([s for _, s in got[i]], [s for _, s in expected[i]], rtol=1e-14) for i in got)
    few = answers(nearest_vectors(docs.where("vec_id in (0, 1, 2, 1020)"), F.col("vec_id") % 20 == 0))
    assert {i: sorted(j for j, _ in x) for i, x in few.items()} == {0: [1, 2]}
    assert nearest_vectors(docs.limit(0), F.lit(True)).count() == 0


def test_partitions_find_nine_of_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PARTITION", 200)
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    rng = np.random.default_rng(2)
    # Groups of directions, and lengths that differ.
    vectors = (rng.normal(0, 1, (40, 24))[rng.integers(0, 40, 6000)] + rng.normal(0, 0.5, (6000, 24))) * rng.uniform(0.5, 2, (6000, 1))
    vectors = vectors.astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    got = answers(nearest_vectors(docs, F.col("vec_id") % 60 == 0))
    expected = plain(np.arange(6000), vectors.astype(float), range(0, 6000, 60))
    shared = [len({j for j, _ in got[i]} & {j for j, _ in expected[i]}) for i in expected]
    assert len(got) == 100 and sum(shared) >= 0.9 * 2000


def test_partitions_are_balanced_and_keep_links_inside():
    rng = np.random.default_rng(4)
    group = np.repeat(np.arange(8), 100)
    points = rng.normal(0, 1, (8, 5))[group] * 10 + rng.normal(0, 1, (800, 5))
    neighbours = np.argsort(((points[:, None] - points) ** 2).sum(axis=2), axis=1)[:, 1:9]
    part = balanced_partitions(points, neighbours, 8)
    assert np.bincount(part, minlength=8).max() <= 106
    assert (part[neighbours] == part[:, None]).mean() > 0.85
