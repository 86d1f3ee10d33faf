"""How quality filters of a corpus overlap, and what each removes in every order.

Every document gets one bit per filter it fails.  All counts of the audit are sums over these
masks, so documents are counted once per part and mask, and every order follows from at most 32 counts.

Whether a text repeats an earlier one is the costly filter.  A counting Bloom filter goes ahead: every text
adds to a few counters, and one that finds a counter of its own at 1 has no copy.  Only the other texts are
shuffled and compared in full.  Counters are summed by Spark's partial and final aggregates.  The filter
takes at most ``SKETCH_BYTES``; with more documents than fit it well, more texts are compared, never fewer.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgov.llm.common import stored

FILTERS = "ABCDE"
#: Bit of the filter for repeated texts.
REPEATED = 1 << FILTERS.index("E")

#: Counters per document and per text, and the largest size of the bitmap of counters above 1.
COUNTERS, HASHES, SKETCH_BYTES = 8, 3, 64 << 20
#: Counters in one row of the bitmap, as Spark's bitmap functions make it.
ROW_BITS = 32_768

LETTERS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"


def failures(text: str) -> int:
    """The mask of the filters A to D that a text fails: under 200 words; under half of them different;
    over 3 % capital letters A-Z; any of ``#$%&*|``."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, LETTERS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
              len(raw.translate(None, MARKS)) < len(raw))
    return sum(1 << i for i, f in enumerate(failed) if f)


def _with_counters(documents: DataFrame, counters: int) -> DataFrame:
    """``documents`` with their text's hash and the numbers of its counters, from 1."""
    numbers = [F.pmod(F.xxhash64("hash", F.lit(i)), F.lit(counters)) + 1 for i in range(HASHES)]
    return documents.withColumn("hash", F.xxhash64("text")).withColumn("counters", F.array(*numbers))


def _shared_counters(documents: DataFrame, counters: int) -> np.ndarray:
    """A bitmap of the counters that more than one document adds to."""
    shared = (documents.select(F.explode(F.array_distinct("counters")).alias("at"))
              .groupBy("at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .groupBy(F.bitmap_bucket_number("at").alias("row"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    bits = np.zeros(counters // 8, np.uint8)
    for row, part in shared.toLocalIterator():
        bits[(row - 1) * ROW_BITS // 8:row * ROW_BITS // 8] = np.frombuffer(part, np.uint8)
    return bits


def failure_masks(documents: DataFrame) -> DataFrame:
    """Every document as (doc_id, part, mask): its language, ``""`` for null, and the filters it fails.

    A null text counts as empty.  A text fails E if a smaller doc_id has the same; so rows that
    repeat one doc_id and text don't fail for each other, and rows without a doc_id never do.
    """
    docs = documents.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                            F.coalesce("text", F.lit("")).alias("text"))
    wanted = max(ROW_BITS, min(COUNTERS * docs.count(), 8 * SKETCH_BYTES))
    counters = 1 << (wanted - 1).bit_length()
    hashed = _with_counters(docs, counters)
    shared = documents.sparkSession.sparkContext.broadcast(_shared_counters(hashed, counters))

    def run(batches):
        for batch in batches:
            texts = batch.column(2).to_pylist()
            at = batch.column(4).flatten().to_numpy().reshape(-1, HASHES) - 1
            repeats = (shared.value[at >> 3] >> (at & 7) & 1).all(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(failures, texts), pa.int32()), batch.column(3),
                 pa.array([t if r else None for t, r in zip(texts, repeats.tolist())], pa.string())],
                ["doc_id", "part", "mask", "hash", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    checked = stored(hashed.mapInArrow(run, f"doc_id {kind}, part string, mask int, hash long, text string"))
    first = (checked.where("text is not null and doc_id is not null").groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", "hash", F.lit(True).alias("first")).distinct())
    maybe = F.col("text").isNotNull() & F.col("doc_id").isNotNull()
    compared = (checked.where(maybe).drop("text").join(first, ["doc_id", "hash"], "left")
                .select("doc_id", "part", F.when(F.col("first"), F.col("mask")).otherwise(
                    F.col("mask").bitwiseOR(F.lit(REPEATED))).alias("mask")))
    return checked.where(~maybe).select("doc_id", "part", "mask").unionByName(compared)


def orders(spark) -> DataFrame:
    """Every order of the filters, step by step: (filter_order, step, bit, earlier), where ``earlier`` has the
    bits of the filters before it."""
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    return spark.createDataFrame(
        [("".join(order), i + 1, bit[f], sum(bit[e] for e in order[:i]))
         for order in permutations(FILTERS) for i, f in enumerate(order)],
        "filter_order string, step int, bit int, earlier int")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of the documents.

    One row per (part, filter_order, step) with the counts kept, removed, redundant (failed, but removed
    earlier), unique_fails (failing nothing else), good_lost and toxic_lost (removed with quality or toxic
    equal to 1 in any of the document's labels), and shapley (removed, summed over all orders).  No documents
    give no rows.  Extra columns are ignored.
    """
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failure_masks(documents).join(marked, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    every = [(1 << i, earlier) for i in range(len(FILTERS)) for earlier in range(1 << len(FILTERS)) if not earlier >> i & 1]
    steps = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(e).alias("earlier")) for b, e in every]))
    failed = F.col("mask").bitwiseAND(F.col("bit")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    share = F.expr(f"n * {len(list(permutations(FILTERS)))} div greatest(bit_count(mask), 1)")
    sums = (counts.withColumn("s", steps).select("part", "mask", "n", "good", "toxic", "s.*")
            .groupBy("part", "bit", "earlier")
            .agg(total("n", ~failed & ~gone).alias("kept"), total("n", failed & ~gone).alias("removed"),
                 total("n", failed & gone).alias("redundant"), total("n", F.col("mask") == F.col("bit")).alias("unique_fails"),
                 total("good", failed & ~gone).alias("good_lost"), total("toxic", failed & ~gone).alias("toxic_lost"),
                 F.sum(F.when(failed, share).otherwise(0)).alias("shapley")))
    return (sums.join(F.broadcast(orders(documents.sparkSession)), ["bit", "earlier"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
