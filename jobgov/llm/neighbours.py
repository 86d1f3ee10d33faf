"""Approximate nearest neighbours with one vantage-point tree per shard.

A tree node keeps a vantage point and the median distance of the node's vectors from it.  By the
triangle inequality a side of the median can be skipped if the query is farther from the
border than from its k-th nearest vector so far.  ``factor`` relaxes this: that distance is
divided by it, so more is skipped; factor one finds exactly the nearest.

Cosine order is the order of distances between unit vectors.  Equal vectors are
held once with their least ids, so that thousands of copies cost as much as one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, and queries that search it in one task, about.
SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF = 128


class Node(NamedTuple):
    point: int
    radius: float
    inner: Node | np.ndarray
    outer: Node | np.ndarray


def build(vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node | np.ndarray:
    """The tree of some rows; a leaf is an array of rows."""
    if len(rows) <= LEAF:
        return rows
    point = int(rng.choice(rows))
    distance = np.linalg.norm(vectors[rows] - vectors[point], axis=1)
    radius = float(np.median(distance))
    inside = distance <= radius
    if inside.all():
        return rows
    return Node(point, radius, build(vectors, rows[inside], rng), build(vectors, rows[~inside], rng))


class Search:
    """The nearest ``k`` rows of each query, gathered while walking a tree."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.vectors, self.queries, self.k, self.factor = vectors, queries, k, factor
        self.far = np.full((len(queries), k), np.inf)
        self.row = np.full((len(queries), k), -1)

    def visit(self, node: Node | np.ndarray, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            squared = 2 - 2 * self.queries[active] @ self.vectors[node].T
            far = np.hstack([self.far[active], np.sqrt(np.maximum(squared, 0))])
            row = np.hstack([self.row[active], np.broadcast_to(node, (len(active), len(node)))])
            best = np.argsort(far, axis=1, kind="stable")[:, :self.k]
            self.far[active], self.row[active] = (np.take_along_axis(a, best, 1) for a in (far, row))
            return
        distance = np.linalg.norm(self.queries[active] - self.vectors[node.point], axis=1)
        inside = distance <= node.radius
        self.visit(node.inner, active[inside])
        self.visit(node.outer, active[~inside])
        near = np.abs(distance - node.radius) <= self.far[active, -1] / self.factor + 1e-9
        self.visit(node.outer, active[inside & near])
        self.visit(node.inner, active[~inside & near])


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, factor: float) -> list[tuple[int, int, float]]:
    """(query_id, vec_id, score) of the nearest ``k`` vectors of every query but itself."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, first, same = np.unique(units, axis=0, return_index=True, return_inverse=True)
    members: list[list[int]] = [[] for _ in first]
    for row, group in enumerate(same.ravel().tolist()):
        if len(members[group]) <= k:
            members[group].append(row)
    held = units[first]
    search = Search(held, queries / np.linalg.norm(queries, axis=1, keepdims=True), min(k + 1, len(held)), factor)
    search.visit(build(held, np.arange(len(held)), np.random.default_rng(0)), np.arange(len(queries)))
    out = []
    for i, found in enumerate(search.row.tolist()):
        rows = [r for group in found if group >= 0 for r in members[group] if ids[r] != query_ids[i]]
        scores = [float(np.dot(queries[i], vectors[r]) / (np.sqrt(np.dot(queries[i], queries[i])) * np.sqrt(np.dot(vectors[r], vectors[r]))))
                  for r in rows]
        best = sorted(zip(scores, rows), key=lambda s: (-s[0], ids[s[1]]))[:k]
        out += [(int(query_ids[i]), int(ids[r]), s) for s, r in best]
    return out


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest cosine for every query row.

    Ties go to the smaller vec_id.  Rows that are null, zero, or hold a null or non-finite
    component take no part; vectors are compared with those of their length.  Rows that
    repeat a vec_id are taken for copies and count once.  Extra columns are ignored.
    """
    limit = float(np.finfo(np.float64).max)
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
                      & F.forall("embedding", lambda x: x.isNotNull() & F.coalesce(F.abs(x) <= limit, F.lit(False))))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(counts, (SHARD_ROWS, QUERY_ROWS)))
    share = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("embedding").alias("length")
    held = rows.select("vec_id", "embedding", length, F.pmod(share, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("vec_id", "embedding", length, every(shards).alias("shard"),
                                      F.pmod(share, F.lit(blocks)).cast("int").alias("block"))

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        vectors, queries = (part.drop_duplicates("vec_id") for part in (vectors, queries))  # copies share a shard and a block
        found = [] if vectors.empty or queries.empty else search_shard(
            vectors.vec_id.to_numpy(), np.stack(vectors.embedding), queries.vec_id.to_numpy(),
            np.stack(queries.embedding), k, factor)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["length", "shard", "block"]
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
