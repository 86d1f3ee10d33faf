"""A convolutional text classifier that scores toxicity.

A word's vector is the sum of hashed embeddings of the word and of its beginnings, so
inflected and compound words share what is learned.  Filters of several widths
slide over the words; the strongest answer of each filter anywhere in the text goes into a
logistic output.  Every labelled document takes part in training: learners of some thousand
documents each work side by side, and what they changed is averaged.  Decision thresholds are calibrated
per language on rows kept out of training.  Scores come from the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from jobgov.llm.common import broadcast_if_small

WORD = re.compile(r"[^\W_]+")
TABLE_BITS = 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Lengths of the word beginnings that are embedded beside the whole word.
BEGINNINGS = (3, 4, 5, 6)
#: Room for a document's id and label.
LABEL_BYTES = 16
#: Documents that a learner gets at most, about.
LEARNER = 8_000
#: Learners report changes in whole steps of this size, whose sums are the same in any order.
STEP = 2.0 ** -24
#: Words of which a task remembers the filter responses.
REMEMBERED = 100_000
#: Rows of an output batch.
ROWS = 1024


class Model(NamedTuple):
    """``filters`` has a matrix (dimensions, filters) for every place of every width."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float]


PLACES = [(w, k) for w in range(len(WIDTHS)) for k in range(WIDTHS[w])]
PAD = [""] * max(WIDTHS)


def split(text: str | None) -> list[str]:
    """The lower-cased words of a text, then padding for the widest filter."""
    return WORD.findall((text or "").lower()) + PAD


def features(words: Iterable[str]) -> np.ndarray:
    """Embedding rows of each word: of the whole word and of its beginnings."""
    mask, row = (1 << TABLE_BITS) - 1, len(BEGINNINGS) + 1
    ids = [crc32(part.encode("utf-8", "replace")) & mask for w in words
           for part in (w + ">", *(w[:n] + str(n) for n in BEGINNINGS))]
    return np.array(ids, np.int64).reshape(-1, row)


def _respond(responses: np.ndarray, words: np.ndarray, biases: np.ndarray) -> list[np.ndarray]:
    """What every filter of each width answers at every place of a text.

    ``responses`` has per filter place and known word the part that the word adds there.
    """
    count, out = len(words) - len(PAD) + 1, []
    for i, (w, k) in enumerate(PLACES):
        part = responses[i].take(words[k:k + count], 0)
        if k:
            out[w] += part
        else:
            out.append(part)
    return [answers + biases[w] for w, answers in enumerate(out)]


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(texts: list[str | None], labels: list[int], epochs: int = 6, rate: float = 0.05,
          batch: int = 32, seed: int = 7, start: Model | None = None) -> Model:
    """Fit the network with Adagrad, from ``start`` or anew; a new one that meets one class only has a constant score."""
    rng = np.random.default_rng(seed)
    number: dict[str, int] = {}
    documents = [np.array([number.setdefault(w, len(number)) for w in split(t)], np.int64) for t in texts]
    parts = features(number)
    model = Model(rng.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32),
                  rng.normal(0, 0.5, (len(PLACES), DIMENSIONS, FILTERS)).astype(np.float32),
                  np.zeros((len(WIDTHS), FILTERS), np.float32),
                  rng.normal(0.3, 0.1, (len(WIDTHS), FILTERS)).astype(np.float32), 0.0, {})
    target = np.asarray(labels, np.float64)
    share = float(np.clip(target.mean(), 0.01, 0.99)) if len(target) else 0.5
    bias = np.array([np.log(share / (1 - share))])
    if start:
        model, bias = Model(*(a.copy() for a in start[:4]), start.bias, {}), np.array([start.bias])
    state = [np.full(a.shape, 1e-3, np.float32) for a in (*model[:4], bias)]

    def step(i: int, array: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        state[i][rows] += gradient ** 2
        array[rows] -= rate * gradient / np.sqrt(state[i][rows])

    for _ in range(epochs if start or 0 < target.sum() < len(target) else 0):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            used, where = np.unique(np.concatenate([documents[d] for d in chosen]), return_inverse=True)
            vectors = model.embeddings[parts[used]].sum(1)
            responses = np.einsum("ud,pdf->puf", vectors, model.filters, optimize=True)
            d_vectors, d_filters = np.zeros_like(vectors), np.zeros_like(model.filters)
            d_biases, d_weights, d_bias, start = np.zeros_like(model.biases), np.zeros_like(model.weights), 0.0, 0
            for d in chosen:
                words = where[start:start + len(documents[d])]
                start += len(words)
                answers = _respond(responses, words, model.biases)
                best = np.array([a.argmax(0) for a in answers])
                top = np.maximum(np.array([a.max(0) for a in answers]), 0)
                error = (_sigmoid((top * model.weights).sum() + bias[0]) - target[d]) / len(chosen)
                d_weights += error * top
                d_bias += error
                back = error * model.weights * (top > 0)
                d_biases += back
                for i, (w, k) in enumerate(PLACES):
                    at_words = words[best[w] + k]
                    d_filters[i] += (vectors[at_words] * back[w][:, None]).T
                    np.add.at(d_vectors, at_words, (model.filters[i] * back[w]).T)
            moved = np.flatnonzero(np.abs(d_vectors).sum(1))
            rows, back_to = np.unique(parts[used[moved]], return_inverse=True)
            gradient = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(gradient, back_to.reshape(len(moved), -1), d_vectors[moved][:, None])
            step(0, model.embeddings, gradient, rows)
            step(1, model.filters, d_filters)
            step(2, model.biases, d_biases)
            step(3, model.weights, d_weights)
            step(4, bias, np.array([d_bias]))
    return model._replace(bias=float(bias[0]))


class Scorer:
    """Scores texts, remembering the responses to words it has met."""

    def __init__(self, model: Model):
        self.model, self.number = model, {}
        self.responses = np.zeros((len(PLACES), 0, FILTERS), np.float32)

    def __call__(self, text: str | None) -> float:
        words = split(text)
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            if len(self.number) > REMEMBERED:
                self.__init__(self.model)
                new = list(dict.fromkeys(words))
            at = len(self.number)
            self.number.update(zip(new, range(at, at + len(new))))
            if at + len(new) > self.responses.shape[1]:
                grown = np.zeros((len(PLACES), 2 * (at + len(new)), FILTERS), np.float32)
                grown[:, :at] = self.responses[:, :at]
                self.responses = grown
            vectors = self.model.embeddings[features(new)].sum(1)
            self.responses[:, at:at + len(new)] = np.einsum("ud,pdf->puf", vectors, self.model.filters, optimize=True)
        places = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        top = np.array([a.max(0) for a in _respond(self.responses, places, self.model.biases)])
        return _sigmoid((np.maximum(top, 0) * self.model.weights).sum() + self.model.bias)


def _numbers(model: Model) -> np.ndarray:
    """All that is learned of a model, in rows of DIMENSIONS numbers; the embeddings come first."""
    flat = np.concatenate([*(a.ravel() for a in model[:4]), [model.bias]]).astype(np.float64)
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _changed(model: Model, rows: np.ndarray, changes: np.ndarray) -> Model:
    """``model`` with ``changes`` added to some rows of its numbers."""
    numbers = _numbers(model)
    numbers[rows] += changes
    flat, parts, at = numbers.ravel(), [], 0
    for array in model[:4]:
        parts.append(flat[at:at + array.size].reshape(array.shape).astype(np.float32))
        at += array.size
    return Model(*parts, float(flat[at]), model.thresholds)


def _taught(rows: DataFrame, start: Model | None, epochs: int, rate: float) -> Model:
    """What the learners, one for each partition of (order, toxic, text), make of ``start`` or a new model.

    A number changes by the mean over the learners that changed its row, so rare words count in full.
    """
    before = start or train([], [])

    def run(batches):
        taken = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: r[:2])
        if taken:
            after = train([r[2] for r in taken], [r[1] for r in taken], epochs, rate, start=start)
            steps = np.rint((_numbers(after) - _numbers(before)) / STEP).astype(np.int64)
            moved = np.flatnonzero(steps.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(moved), *map(pa.array, steps[moved].T.copy())], ["row", *names])

    names = [f"n{i}" for i in range(DIMENSIONS)]
    changes = (rows.mapInArrow(run, ", ".join(f"{n} long" for n in ["row", *names]))
               .groupBy("row").agg(*[F.avg(n).alias(n) for n in names]).toPandas())
    return _changed(before, changes["row"].to_numpy(np.int64), changes[names].to_numpy(np.float64) * STEP)


def learn(labelled: DataFrame) -> Model:
    """A model learned from all labelled rows of (doc_id, text, toxic).

    The first learner's documents give a start, from which all others go on at the same time.
    """
    known = labelled.where("toxic is not null")
    learners = max(ceil(known.count() / LEARNER), 1)
    first = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(learners)) == 0
    columns = [F.xxhash64("doc_id", "text").alias("order"), F.col("toxic").cast("int").alias("toxic"), "text"]
    model = _taught(known.where(first).select(columns).repartition(1), None, 6, 0.05)
    if learners == 1:
        return model
    # Dealt in turn, not by a key, so that all learners get as many documents.
    return _taught(known.where(~first).select(columns).repartition(learners - 1), model, 1, 0.02)


def _best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The middle of the gap between scores that gives the best F1 value; 0.5 without both classes.

    With ``counts``, a score stands for that many rows, of which ``labels`` are toxic."""
    counts = np.ones(len(labels)) if counts is None else counts
    if not 0 < labels.sum() < counts.sum():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    f1 = 2 * labels[order].cumsum() / (counts[order].cumsum() + labels.sum())
    ranked = np.append(scores[order], 0.0)
    f1[ranked[:-1] == ranked[1:]] = 0
    best = int(f1.argmax())
    return float((ranked[best] + ranked[best + 1]) / 2)


def fit(labelled: DataFrame) -> Model:
    """A model with thresholds, learned from all labelled rows of (doc_id, text, lang, toxic).

    A fifth of them is kept out of training and gives the thresholds: one per language with
    at least 20 toxic rows, and ``""`` for all others.  Scores are counted to four places for that.
    """
    known = labelled.where("toxic is not null")
    kept = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    model = learn(known.where(~kept))
    judged = score(known.where(kept).select(F.col("toxic").cast("int").alias("doc_id"), "lang", "text"), model)
    counts = (judged.groupBy("lang", F.round("score", 4).alias("score"))
              .agg(F.sum("doc_id").alias("toxic"), F.count(F.lit(1)).alias("rows")).toPandas())
    every = counts.groupby("score", as_index=False)[["toxic", "rows"]].sum()
    groups = {"": every} | {lang: group for lang, group in counts.groupby("lang") if group["toxic"].sum() >= 20}
    return model._replace(thresholds={lang: _best_threshold(*(group[c].to_numpy(float) for c in ("score", "toxic", "rows")))
                                      for lang, group in groups.items()})


def _scored(rows: DataFrame, model: Model, text: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """The first two columns of ``rows`` with the score of each row's text."""
    def run(batches):
        scorer = Scorer(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                scores = pa.array([scorer(t.as_py()) for t in text(part)], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], scores], [*part.schema.names[:2], "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:2], StructField("score", DoubleType())]))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang, score) of every document from its whole text; null counts as empty."""
    return _scored(documents.select("doc_id", F.col("lang").cast("string"), "text"), model, lambda part: part.column(2))


def score_rows(documents: DataFrame, model: Model) -> DataFrame:
    """(row, lang, score) like :func:`score`, with the whole document as ``row``; its text is sent to Python once."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("lang").cast("string"))
    return _scored(rows, model, lambda part: part.column(0).field("text"))


def toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Every document as (doc_id, held_out, score, predicted), where ``predicted`` is 1 from 0.5 on,
    learned from the labels of documents that are not held out.

    Repeated documents give repeated results; a repeated document or label counts as often in training."""
    labelled = documents.select("doc_id", "text", "lang").where(~held_out).join(
        broadcast_if_small(labels.select("doc_id", "toxic"), LABEL_BYTES), "doc_id")
    return score(documents, learn(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def is_toxic(model: Model) -> Column:
    """Whether a row (lang, score) reaches its language's threshold."""
    limit = F.lit(model.thresholds[""])
    for lang, value in sorted(model.thresholds.items()):
        limit = F.when(F.col("lang") == lang, value).otherwise(limit)
    return F.col("score") >= limit
