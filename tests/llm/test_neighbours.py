"""Nearest vectors against comparing all of them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobgov.llm import neighbours
from jobgov.llm.neighbours import nearest, search_shard


def brute(ids, vectors, asked, k):
    out = set()
    for i in np.flatnonzero(asked):
        score = vectors @ vectors[i] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[i])
        best = sorted((-round(s, 12), j) for s, j in zip(score.tolist(), ids.tolist()) if j != ids[i])[:k]
        out |= {(int(ids[i]), n + 1, j) for n, (_, j) in enumerate(best)}
    return out


@pytest.mark.parametrize("factor,recall", [(1.0, 1.0), (1.5, 0.9)])
def test_recall(factor, recall):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 12)) + 3 * rng.normal(size=(8, 12))[rng.integers(0, 8, 6000)]
    ids, asked = np.arange(6000), np.arange(6000) % 50 == 0
    want = {(q, v) for q, _, v in brute(ids, vectors, asked, 5)}
    got = {(q, v) for q, v, _ in search_shard(ids, vectors, ids[asked], vectors[asked], 5, factor)}
    assert len(want & got) >= recall * len(want)


def test_copies_shards_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 4)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6))
    vectors[100:250] = vectors[0]
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    odd = [(1000, None, 1), (1050, [0.0] * 6, 1), (1100, [None] + [1.0] * 5, 1), (1150, [float("nan")] + [1.0] * 5, 1),
           (1200, [float("inf")] + [1.0] * 5, 1), (1250, [], 1), (1300, [1.0, 2.0], 1), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    got = {(r.query_id, r["rank"], r.vec_id) for r in nearest(table, F.col("vec_id") % 50 == 0).collect()}
    assert got == brute(np.arange(400), vectors, np.arange(400) % 50 == 0, 5)
    twice = nearest(table.unionByName(table), F.col("vec_id") % 50 == 0).collect()
    assert len(twice) == len(got) and {(r.query_id, r["rank"], r.vec_id) for r in twice} == got
    assert nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    few = nearest(table.where("vec_id in (0, 1)"), F.col("vec_id") % 50 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in few] == [(0, 1, 1)]
