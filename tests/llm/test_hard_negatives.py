"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobgov.llm import hard_negatives as hn


def brute(rows, k=5, percent=80):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a in (i for i in whole if i % 100 == 0):
        label, v = whole[a]
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in whole.items() if i != a and len(w) == len(v)}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == label][:k]:
            fit = [i for i in ranked if whole[i][0] != label and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:k])}
    return out


@pytest.mark.parametrize("block", [50, 10_000])
def test_every_pair_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 3)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 20)) * 0.2 + rng.normal(size=(6, 20))[rng.integers(0, 6, 900)]
    vectors[300:420] = vectors[0]
    vectors[5] = 0
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors.tolist())] + [(1000, 1, [0.5] * 3), (1001, 1, [0.5] * 3), (1002, 2, [0.45] * 3)]
    odd = [(1100, None, [1.0] * 20), (1200, 1, None), (1300, 1, [None] + [1.0] * 19), (1400, 1, [float("nan")] * 20),
           (1500, 1, [float("-inf")] + [1.0] * 19), (1600, 1, []), (None, 1, [1.0] * 20)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, label int, embedding array<double>, score int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 100 == 0).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == brute(rows)


def test_few_rows(spark):
    shape = "vec_id long, label int, embedding array<float>"
    assert hn.hard_negatives(spark.createDataFrame([], shape), F.col("vec_id") % 100 == 0).count() == 0
    lone = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (3, 2, [1.0])], shape)
    assert hn.hard_negatives(lone, F.col("vec_id") % 100 == 0).count() == 0
    same = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (1, 1, [1.0]), (3, 2, [1.0])], shape)
    assert [tuple(r) for r in hn.hard_negatives(same, F.col("vec_id") % 100 == 0).collect()] != []
