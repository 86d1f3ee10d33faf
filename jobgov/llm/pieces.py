"""Encode texts with a SentencePiece vocabulary, and decode them.

The public vocabularies merge pairs of pieces by rank.  No piece crosses from a word into the
space after it or over a line break, so a text may be cut there and each part be encoded for
itself.  Long documents are cut into chunks at such places, the chunks are encoded by different
tasks, and their ids are joined in order.  The ids are those of the sentencepiece
library, but for the character U+2581, which the library takes for a space: it is
encoded as bytes, so that decoding returns every text exactly.
"""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

#: Documents with more characters are encoded in chunks of about this size.
CHUNK = 1 << 16
UNIT = re.compile(r" *[^ \n]+|\n| +")
CUT = re.compile(r"(?<=[^ ]) ")
SPACE = "▁"
#: Words whose ids a task remembers.
REMEMBERED = 200_000
#: Rows of an output batch.
ROWS = 256


class Codec(dict):
    """Remembers the ids of words; ``model`` is the content of a SentencePiece model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE else
                      b"" if p.type in (p.CONTROL, p.UNKNOWN) else p.piece.replace(SPACE, " ").encode()
                      for p in proto.pieces]
        self.mark = [self.library.piece_to_id(f"<0x{b:02X}>") for b in SPACE.encode()]

    def __missing__(self, unit: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        first, *rest = map(self.library.encode, unit.split(SPACE))
        self[unit] = first + [i for part in rest for i in self.mark + part]
        return self[unit]

    def encode(self, text: str, first: bool = True) -> np.ndarray:
        """The ids of a text; ``first`` if it is not the continuation of another."""
        units = UNIT.findall(" " + text if first and text else text)
        return np.fromiter(chain.from_iterable(map(self.__getitem__, units)), np.int32)

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """A text cut before spaces, each part at least ``size`` long but the last."""
    out, at = [], 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        out.append(text[at:cut.start()])
        at = cut.start()
    return [*out, text[at:]]


def _batches(columns: list[pa.Array], arrays: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names)


def encode(documents: DataFrame, model: bytes, size: int = CHUNK) -> DataFrame:
    """(doc_id, token_ids) of every document.  Null and empty texts have no ids; repeated rows
    give repeated results."""
    short, joined = _encoded(documents, model, size, False)
    return short.unionByName(joined)


def _digest(codec: Codec, ids: np.ndarray) -> str:
    """The digest of the text that ids decode to."""
    return sha256(codec.decode(ids.tolist()).encode()).hexdigest()


def _encoded(documents: DataFrame, model: bytes, size: int, checked: bool) -> tuple[DataFrame, DataFrame]:
    """The ids of short and of long documents; ``checked`` adds text_sha256 to the short ones.

    A task encodes and checks with one codec in one Python process.
    """
    def short(batches):
        codec = Codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [codec.encode(t.as_py() or "") for t in part.column(1)]
                marks = [pa.array([_digest(codec, i) for i in ids], pa.string())] if checked else []
                yield _batches([part.column(0), *marks], ids, ["doc_id", *["text_sha256"] * checked, "token_ids"])

    def cut(batches):
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                parts = chunks(text.as_py(), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[at].as_py()] * len(parts), batch.schema.field(0).type),
                     pa.array([batch.column(2)[at].as_py()] * len(parts), pa.int64()),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    ["doc_id", "text_hash", "chunk", "text"])

    def long(batches):
        codec = Codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [codec.encode(t.as_py(), c.as_py() == 0) for c, t in zip(part.column(2), part.column(3))]
                yield _batches(part.columns[:3], ids, ["doc_id", "text_hash", "chunk", "token_ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    docs = documents.select("doc_id", "text")
    giant = F.coalesce(F.char_length("text") > size, F.lit(False))
    pieces = (docs.where(giant).withColumn("text_hash", F.xxhash64("text"))
              .mapInArrow(cut, f"doc_id {kind}, text_hash long, chunk int, text string")
              .repartition("doc_id", "chunk")
              .mapInArrow(long, f"doc_id {kind}, text_hash long, chunk int, token_ids array<int>"))
    joined = (pieces.groupBy("doc_id", "text_hash")
              .agg(F.array_sort(F.collect_set(F.struct("chunk", "token_ids"))).alias("parts"),
                   F.sum((F.col("chunk") == 0).cast("int")).alias("copies"))
              .select("doc_id", F.flatten("parts.token_ids").alias("token_ids"),
                      F.explode(F.sequence(F.lit(1), "copies"))).drop("col"))
    mark = "text_sha256 string, " if checked else ""
    return docs.where(~giant).mapInArrow(short, f"doc_id {kind}, {mark}token_ids array<int>"), joined


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) of rows (doc_id, token_ids)."""
    def run(batches):
        codec = Codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                texts = [codec.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def encoded_and_checked(documents: DataFrame, model: bytes, size: int = CHUNK) -> DataFrame:
    """(doc_id, token_ids, n_tokens, text_sha256): the ids of every document and the digest of the text
    that they decode to."""
    def check(batches):
        codec = Codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                marks = [_digest(codec, i.values.to_numpy()) for i in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(marks, pa.string())],
                                                 ["doc_id", "token_ids", "text_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    short, joined = _encoded(documents, model, size, True)
    long = joined.mapInArrow(check, f"doc_id {kind}, token_ids array<int>, text_sha256 string")
    return short.unionByName(long).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "text_sha256")
