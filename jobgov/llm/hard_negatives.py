"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are compared by the inner product of whole numbers.  Each task reads them in blocks, turned so that a
dimension's values lie together.  For an anchor, the dimensions are read from its largest component to its
smallest.  What the dimensions still to come can add at least and at most is known from their least and greatest
values in the block, so ever fewer rows can still reach what is looked for; these are the candidates of the next
dimensions.  A row is left out only if it can't count.

Anchors are broadcast, ``ANCHOR_ROWS`` at a time, to tasks that scan the stored vectors in place: vectors are
never shuffled, and a task holds one block of vectors and the best rows found per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobgov.llm.common import stored

#: Anchors that one scan of the vectors serves.
ANCHOR_ROWS = 65_536
#: Dimensions that are read between two looks at the candidates.
STEP = 8

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
NOTHING = np.iinfo(np.int64).min


class Block:
    """Vectors of one length, dimension by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.least, self.greatest = self.columns.min(1), self.columns.max(1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose score with the anchor is from ``low`` to ``high``, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.least, anchor * self.greatest
        rest = [np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum)]
        partial = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            for d in order[at:at + STEP]:
                partial += anchor[d] * self.columns[d, rows]
            after = min(at + STEP, len(order))
            open_ = (partial + rest[1][after] >= low) & (partial + rest[0][after] <= high)
            rows, partial = rows[open_], partial[open_]
        return rows, partial


def _best(found: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The first ``k`` of (-score, id) pairs, highest score first, ties by smaller id."""
    chosen = np.lexsort((ids, -scores))[:k]
    return sorted(found + list(zip((-scores[chosen]).tolist(), ids[chosen].tolist())))[:k]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        vectors, lengths = batch.column(2), batch.column(2).value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            yield Block(ids[rows], labels[rows], vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length))


def _scan(vectors: DataFrame, search: Callable[[Iterator[Block]], Iterator[tuple]]) -> DataFrame:
    """What ``search`` finds in every task's blocks, as rows of FOUND."""
    def run(batches):
        names = [c.split()[0] for c in FOUND.split(", ")]
        rows = list(search(_blocks(batches)))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)

    return vectors.mapInArrow(run, FOUND)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, numbers): components times ``scale``, rounded down.  Rows with a null vec_id, label or
    vector, an empty vector, or a null or non-finite component are left out."""
    limit = float(np.finfo(np.float64).max)
    vector = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                   & F.forall("embedding", lambda x: x.isNotNull() & F.coalesce(F.abs(x) <= limit, F.lit(False))))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                    F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("numbers")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (vec_id, label, embedding).

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  For each of
    them, the ``negatives`` rows of other labels with the highest scores from ``percent`` of the positive's score up
    to that score are returned.  Ties go to the smaller vec_id.  Vectors are compared with those of
    their length.  Rows with the anchor's vec_id are the anchor itself; other repeated rows take a rank each.
    A repeated anchor asks once, as its least label and vector.  Extra columns are ignored.
    """
    rows = stored(usable(vectors, scale))
    asking = rows.where(is_anchor)
    blocks = -(-asking.count() // ANCHOR_ROWS)
    found = [_negatives(rows, asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), positives, negatives, percent)
             for i in range(blocks)]
    result = found[0] if found else rows.sparkSession.createDataFrame([], FOUND + ", rank int")
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))


def _negatives(rows: DataFrame, asking: DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    anchors = {r.vec_id: (r.label, np.array(r.numbers, np.int64)) for r in sorted(asking.collect(), reverse=True)}
    context = rows.sparkSession.sparkContext
    sent = context.broadcast(anchors)

    def same_label(blocks):
        best = {a: [] for a in sent.value}
        for block in blocks:
            for a, (label, anchor) in sent.value.items():
                if len(anchor) == len(block.columns):
                    low = -best[a][-1][0] if len(best[a]) == positives else NOTHING
                    near, scores = block.scores(anchor, np.flatnonzero((block.labels == label) & (block.ids != a)), low, -NOTHING - 1)
                    best[a] = _best(best[a], scores, block.ids[near], positives)
        return ((a, None, None, i, -s) for a, top in best.items() for s, i in top)

    chosen = {}
    for r in _ranked(_scan(rows, same_label), ["anchor_id"], positives).collect():
        chosen.setdefault(r.anchor_id, []).append((r.vec_id, r.score))
    wanted = context.broadcast(chosen)

    def other_labels(blocks):
        best = {(a, p): [] for a, near in wanted.value.items() for p in near}
        for block in blocks:
            for a, near in wanted.value.items():
                label, anchor = sent.value[a]
                if len(anchor) != len(block.columns):
                    continue
                lows = [max(-(-percent * s // 100), -best[a, (i, s)][-1][0] if len(best[a, (i, s)]) == negatives else NOTHING)
                        for i, s in near]
                rows_, scores = block.scores(anchor, np.flatnonzero(block.labels != label), min(lows), max(s for _, s in near))
                for (i, s), low in zip(near, lows):
                    fit = (scores >= low) & (scores <= s)
                    best[a, (i, s)] = _best(best[a, (i, s)], scores[fit], block.ids[rows_[fit]], negatives)
        return ((a, p, ps, i, -s) for (a, (p, ps)), top in best.items() for s, i in top)

    return _ranked(_scan(rows, other_labels), ["anchor_id", "positive_id", "positive_score"], negatives)
