"""Newest row per key, and newest n rows per key.

``latest_per_key`` is an aggregation, not a window: it keeps, per key, the
maximum of a struct whose leading fields are the ordering columns.  Spark
aggregates partially before the shuffle (sorting each input partition by key)
and finally after it, so a key holding a third of all rows is reduced to one
row per input partition before anything moves, and no task sees the whole group.

``top_n_per_key`` is a ranking window with a literal bound; Spark then adds a
``WindowGroupLimit`` on both sides of the shuffle, which likewise ships at
most n rows per key and partition.

Ordering follows one rule everywhere: every ordering column descending with
nulls lowest (Spark orders struct fields ascending with nulls first, so the
struct maximum is exactly that).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PICK = "__pick"


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (descending, nulls
    lowest), ties broken by the remaining ``columns`` in the same way.

    ``order`` holds column names or expressions; expressions must be
    aliased.  The result has ``keys`` followed by ``columns`` (default: every
    other column of ``df``).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    order_names = [f"__o{i}" for i in range(len(order_cols))]
    fields = [c.alias(n) for c, n in zip(order_cols, order_names)]
    fields += [F.col(c).alias(c) for c in columns]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in columns])


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The ``n`` greatest rows per key in ``order`` (descending, nulls
    lowest), numbered 1..n in ``rank_col``.

    ``n`` must be a Python int: a literal bound lets Spark limit each group
    on the map side of the shuffle.
    """
    if n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(0))
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in _cols(order)])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))