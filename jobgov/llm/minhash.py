"""Near-duplicate groups by b-bit MinHash.

A document's set holds its distinct word shingles.  Of every minimum over a random order of all shingles only the
lowest bits are kept and packed; equal bits, less those that agree by chance, estimate how similar two sets are.
The full minima are used once, to put a document into one bucket per band.  Candidates are documents
that share a bucket and whose packed bits allow the similarity; each link is confirmed on the full sets.

A crowd of near copies shares its buckets, so pairs are found in two steps.  First every document is compared
with the least one that it shares a bucket with, which brings a crowd together in one link each.  Then
only buckets that still hold different groups are searched, and there only the documents outside the
bucket's main group are compared with the others.  Documents that were compared with the same one need no
comparison if their distances from it differ by more than a link allows (the Jaccard distance is a metric).

Two sets of similarity 0.8 share no bucket with a chance of 5 in a million, and are missed by the estimate with less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.llm.common import stored
from jobgov.operators.graph import connected_components

BANDS, ROWS = 40, 6
#: Lowest bits kept of every minimum, each in bit planes of WORDS 64-bit numbers.
BITS = 2
HASHES = BANDS * ROWS
WORDS = -(-HASHES // 64)
#: The estimate may fall short of the true similarity by this much: five standard deviations at 0.8.
SHORTFALL = 0.15

_numbers = np.random.default_rng(13)
FACTORS = _numbers.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
ADDED = _numbers.integers(0, 1 << 32, HASHES, dtype=np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """The distinct word shingles of texts as sorted 64-bit hashes, remembering the hashes of words."""

    REMEMBERED = 1 << 20

    def __init__(self, size: int):
        self.size, self.known = size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """A-Z count as a-z, words end at ASCII white space; fewer words than a shingle are one shingle."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        for w in {w for w in words if w not in self.known}:
            self.known[w] = xxhash.xxh64_intdigest(w, 1)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ numbers[i:len(mixed) + i]) * MIX
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def minima(shingles: np.ndarray, block: int = 4096) -> np.ndarray:
    """The least value of every hash function over a set that isn't empty."""
    low, least = (shingles >> np.uint64(16)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), block):
        np.minimum(least, (FACTORS[:, None] * low[None, at:at + block] + ADDED[:, None]).min(1), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, one plane after another, as signed 64-bit numbers."""
    planes = np.zeros((BITS, WORDS * 64), np.uint8)
    for bit in range(BITS):
        planes[bit, :HASHES] = _spread(least) >> np.uint32(bit) & np.uint32(1)
    return np.packbits(planes, axis=1, bitorder="little").view("<i8").ravel()


def _spread(least: np.ndarray) -> np.ndarray:
    """Minima hashed once more: their own lowest bits depend on those of the shingles."""
    mixed = least * np.uint32(0x85EBCA6B)
    return mixed ^ mixed >> np.uint32(15)


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two packed signatures, corrected for bits that agree by chance."""
    differing = F.lit(0)
    for word in range(WORDS):
        planes = [F.get(a, F.lit(p * WORDS + word)).bitwiseXOR(F.get(b, F.lit(p * WORDS + word))) for p in range(BITS)]
        either = planes[0]
        for plane in planes[1:]:
            either = either.bitwiseOR(plane)
        differing = differing + F.bit_count(either)
    chance = 2.0 ** -BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, buckets, bits) of every document; null digests for empty sets."""
    def run(batches):
        shingler = Shingler(size)
        for batch in batches:
            out = []
            for text in batch.column(1):
                found = shingler(text.as_py())
                if not len(found):
                    out.append((0, None, None, None))
                    continue
                least = minima(found)
                bands = least.reshape(BANDS, ROWS)
                out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                            [xxhash.xxh64_intdigest(b.tobytes(), i) - 2**63 for i, b in enumerate(bands)], packed(least)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in out], kind) for i, kind in enumerate(
                    (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))))],
                ["doc_id", "n_shingles", "digest", "buckets", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest binary, buckets array<long>, bits array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` (src, dst) with the ``distance`` of their full sets, and whether they are ``linked``."""
    def run(batches):
        shingler = Shingler(size)
        for batch in batches:
            distance, linked = [], []
            for a, b in zip(batch.column(2), batch.column(3)):
                one, two = shingler(a.as_py()), shingler(b.as_py())
                both = len(np.intersect1d(one, two, assume_unique=True))
                union = len(one) + len(two) - both
                distance.append(1 - both / union)
                linked.append(100 * both >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance, pa.float64()), pa.array(linked, pa.bool_())],
                                             ["src", "dst", "distance", "linked"])

    kind = pairs.schema["src"].dataType.simpleString()
    sides = (pairs.join(texts.select(F.col("node").alias("dst"), F.col("text").alias("second")), "dst")
             .join(texts.select(F.col("node").alias("src"), F.col("text").alias("first")), "src"))
    return stored(sides.select("src", "dst", "first", "second").mapInArrow(
        run, f"src {kind}, dst {kind}, distance double, linked boolean"))


def links(nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (src, dst) that join exactly the sets of similar documents, directly or over others that are.

    ``nodes`` (node, buckets, bits) holds one document per distinct set, ``texts`` (node, text) their texts.
    """
    near = percent / 100 - SHORTFALL
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    crowded = (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1"))
    met = stored(entries.join(crowded.select("bucket", "least"), "bucket"))
    texts = stored(texts.join(met.select("node").distinct(), "node", "left_semi"))

    signed = nodes.select("node", "bits")
    nearest = (met.groupBy("node").agg(F.min("least").alias("pivot")).where("pivot <> node").join(signed, "node")
               .join(signed.select(F.col("node").alias("pivot"), F.col("bits").alias("others")), "pivot")
               .where(similarity(F.col("bits"), F.col("others")) >= near))
    first = _confirmed(nearest.select(F.col("pivot").alias("src"), F.col("node").alias("dst")), texts, size, percent)
    edges = first.where("linked").select("src", "dst")
    groups = connected_components(edges).select("node", F.col("component").alias("group"))
    placed = (met.select("node", "bucket").join(groups, "node", "left")
              .withColumn("group", F.coalesce("group", "node")))
    sizes = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("bucket", "main"))
    pivots = first.select(F.col("dst").alias("node"), F.col("src").alias("pivot"), "distance")
    members = stored(placed.join(mixed, "bucket").join(signed, "node").join(pivots, "node", "left"))
    a, b = members.where("group <> main").alias("a"), members.alias("b")
    known = (F.col("a.pivot") == F.col("b.node")) | (F.col("b.pivot") == F.col("a.node"))
    far = (F.col("a.pivot") == F.col("b.pivot")) & (F.abs(F.col("a.distance") - F.col("b.distance")) > 1 - percent / 100 + 1e-9)
    apart = F.coalesce(known, F.lit(False)) | F.coalesce(far, F.lit(False))
    once = (F.col("b.group") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    pairs = (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.group") != F.col("b.group")) & once & ~apart
                    & (similarity(F.col("a.bits"), F.col("b.bits")) >= near))
             .select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct())
    return edges.unionByName(_confirmed(pairs, texts, size, percent).where("linked").select("src", "dst"))


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document as (doc_id, n_shingles, component_id, kept).

    Documents are linked if the shingles they share, of ``size`` words, are at least ``percent`` of all their
    shingles.  ``component_id`` is the least doc_id that can be reached over links, and ``kept`` marks that document.
    Null and blank texts have no shingles and no links.  Repeated rows are kept or not together.  Rows with a null doc_id link no others;
    their component is that of the documents with their set, or null, and they are not kept.  Extra columns are ignored.
    """
    marks = stored(signatures(documents, size))
    nodes = stored(marks.where("doc_id is not null and digest is not null")
                   .groupBy("digest", "buckets", "bits").agg(F.min("doc_id").alias("node")))
    texts = documents.where("doc_id is not null").select(F.col("doc_id").alias("node"), "text")
    groups = connected_components(links(nodes, texts, size, percent)).select("node", "component")
    reached = (nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id")))
    return (marks.select("doc_id", "n_shingles", "digest").join(reached, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
