"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgov.session import stored

#: A table is broadcast only when its stored size is at most this.
BROADCAST_BYTES = 64 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a stored table for broadcasting if its rows, of ``row_bytes`` each, are within
    BROADCAST_BYTES together; beyond it the planner shuffles both sides."""
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df.hint("merge")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is.  Text of ASCII alone
    takes the byte-wise ``lower``, which then does the same much faster."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def part_of(doc_id: Column, parts: int) -> Column:
    """A fixed part from 0 to ``parts - 1`` for every document, by the checksum of its id's text;
    part 0 for null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by the hash of ``key`` and so the same in every run."""
    share = size / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.xxhash64(key) < F.lit(int(share * 2**64) - 2**63))
