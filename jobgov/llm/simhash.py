"""Near-duplicate groups by SimHash with covering locality-sensitive hashing.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Links are found through covering masks: every bit gets a nonzero code
of ``radius + 1`` bits, and mask ``v`` keeps the bits whose code shares an odd number of
ones with ``v``.  For any ``radius`` bits some mask keeps none of them, so two
fingerprints within the radius are equal under at least one mask: no link is lost.
Fingerprints that meet another one under a mask are then compared through their
neighbours: two of them are within the radius exactly if some bit pattern lies half
way between.  Each pattern links all fingerprints around it to the least one, so a crowd
of near copies makes a few links each instead of all pairs, and a
pattern has at most as many fingerprints as it has neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobgov.llm.common import stored
from jobgov.operators.graph import connected_components

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 255 * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count
    repeatedly, and a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for at in range(0, total, BLOCK):
        pairs = zip(starts[at:min(at + BLOCK, total)].tolist(), ends[at + size - 1:at + size - 1 + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
        padded = np.zeros(-(-len(hashes) // 255) * 255, "<u8")
        padded[:len(hashes)] = hashes
        bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, BITS)
        ones += bits.sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    def run(batches):
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())],
                                             ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are outside at least one of them."""
    codes = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % codes + 1) & v).bit_count() % 2)
            for v in range(1, codes + 1)]


def _flips(mask: int, distance: int) -> list[int]:
    """All patterns of at most ``distance`` bits outside a mask, fewest bits first."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(1 << i for i in c)) for n in range(distance + 1) for c in combinations(free, n)]


def links(marks: DataFrame, radius: int) -> DataFrame:
    """Edges (src, dst) between ``node`` values of the table (fingerprint, node) that
    join exactly the fingerprints within ``radius`` bits, directly or over others that are."""
    masks = covering_masks(radius)
    keys = marks.select("fingerprint", "node", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "key"))
    crowded = keys.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(keys.join(crowded, ["mask", "key"], "left_semi"))
    near, far = radius // 2, radius - radius // 2
    flips = F.lit([_flips(m, far) for m in masks])[F.col("mask")]
    inner = F.lit([len(_flips(m, near)) for m in masks])[F.col("mask")]
    around = (met.select("mask", "node", "fingerprint", inner.alias("inner"),
                         F.posexplode(flips).alias("i", "flip"))
              .withColumn("pattern", F.col("fingerprint").bitwiseXOR(F.col("flip"))))
    least = F.min(F.when(F.col("i") < F.col("inner"), F.col("node"))).over(
        Window.partitionBy("mask", "pattern"))
    return (around.select(least.alias("src"), F.col("node").alias("dst"))
            .where("src is not null and src <> dst").distinct())


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every document as (doc_id, fingerprint, component_id): 16 hexadecimal digits, and the
    least doc_id that can be reached over links of at most ``radius`` differing bits.

    Null and blank texts have fingerprint zero and are linked like any other.  Rows with a
    null doc_id take part in no link of their own; their component is that of the
    documents with their fingerprint, or null.  Extra columns are ignored.
    """
    marks = stored(fingerprints(documents, shingle))
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                   .where("node is not null"))
    groups = connected_components(links(nodes, radius)).select("node", "component")
    reached = (nodes.join(groups, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marks.join(reached, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
