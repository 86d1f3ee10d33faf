"""Tell the language of texts with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the byte 4-grams that are typical of it.  The filters
share their hash functions and lie side by side: slot ``i`` holds one bit per language, in as
many words as the languages need, so and-ing an n-gram's slots gives all languages that contain it at once.  A text's
n-grams are counted per language, the counts are corrected for the filters' false
positives, and the language with the most n-grams wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobgov.llm.common import bounded_sample

UNKNOWN = "und"
SLOT_BITS = 20
#: Odd multipliers of the multiply-and-shift hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Bytes of a text whose n-grams are looked up at once.
BLOCK = 1 << 20
#: An n-gram is typical of a language if it makes up this share of its n-grams at least ...
LEAST_SHARE = 1e-5
#: ... and this share of what it makes up in the language where it is most frequent.
LEAST_RATIO = 0.25


class Filters(NamedTuple):
    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def ngrams(text: str):
    """The 4-grams of the lower-cased text's bytes as numbers, in blocks."""
    data = b" " + text.lower().encode("utf-8", "replace") + b"   "
    for at in range(0, len(data) - 3, BLOCK):
        count = min(BLOCK, len(data) - 3 - at)
        yield np.ndarray(count, "<u4", data, at, (1,))


def _places(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(h)) >> np.uint32(32 - SLOT_BITS) for h in HASHES]


def build_filters(typical: list[tuple[str, int]]) -> Filters:
    """Filters of (language, n-gram) pairs."""
    grams: dict[str, list[int]] = {}
    for lang, gram in typical:
        grams.setdefault(lang, []).append(gram)
    languages = sorted(grams)
    kind, bits = next(((k, bits) for k, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32))
                       if len(languages) <= bits), (np.uint64, 64))
    slots = np.zeros((1 << SLOT_BITS, max(-(-len(languages) // bits), 1)), kind)
    fill = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        word, bit = slots[:, i // bits], kind(1 << i % bits)
        for places in _places(np.array(grams[lang], np.uint32)):
            word[places] |= bit
        fill[i] = np.count_nonzero(word & bit) / len(word)
    return Filters(languages, slots, fill ** len(HASHES))


def predict(text: str | None, filters: Filters) -> tuple[str, float]:
    """The most likely language and its share of the evidence; ('und', 0) for a text without letters."""
    if not text or not filters.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    counts, total = np.zeros(len(filters.languages)), 0
    for grams in ngrams(text):
        first, *others = _places(grams)
        found = []
        for word in filters.slots.T:
            masks = word[first]
            for places in others:
                masks &= word[places]
            found += [np.count_nonzero(masks & masks.dtype.type(1 << i))
                      for i in range(min(masks.dtype.itemsize * 8, len(counts) - len(found)))]
        counts += found
        total += len(grams)
    true = np.maximum(counts - total * filters.false_positives, 0) / (1 - filters.false_positives)
    best = int(true.argmax())
    return filters.languages[best], float(true[best] / true.sum()) if true.sum() else 0.0


def fit(documents: DataFrame, sample: int = 50_000) -> Filters:
    """Filters learned from the non-null texts and languages of (doc_id, text, lang).

    Reads about ``sample`` documents at most.  The typical n-grams number at most
    1 / LEAST_SHARE per language, whatever the corpus.
    """
    def count(batches):
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1)):
                for grams in ngrams(text.as_py()):
                    texts.setdefault(lang.as_py(), []).append(np.unique(grams, return_counts=True))
            for lang, parts in texts.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])

    known = documents.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    counts = (bounded_sample(known, "doc_id", sample).select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    typical = (counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
               .where(F.col("share") >= LEAST_SHARE)
               .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
               .where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram"))
    return build_filters([tuple(r) for r in typical.collect()])


def identify(documents: DataFrame, filters: Filters) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    Null texts and texts without a letter are 'und' with score 0; repeated rows give repeated results.
    """
    def run(batches):
        for batch in batches:
            found = [predict(t.as_py(), filters) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Every document as (doc_id, held_out, lang_pred, score), learned from those not held out."""
    filters = fit(documents.where(~held_out))
    return identify(documents, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
