"""Join many rows per key with one row per key, however busy a key is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
SPREAD = 32


def _is_broadcast(df: DataFrame) -> bool:
    """Whether the planner takes ``df`` for small enough to broadcast it."""
    state = df.sparkSession._jsparkSession.sessionState()
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= state.conf().autoBroadcastJoinThreshold()


def spread_join(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner",
                spread: int = SPREAD) -> DataFrame:
    """``rows`` joined with ``per_key`` on ``keys``.

    Every row gets a salt from its content and ``per_key`` is repeated once
    per salt, so a key with a third of all rows is dealt to ``spread`` tasks.
    The salt is no random number: a task that is run again deals the same way.
    A ``per_key`` that is broadcast is not repeated, as no row moves then.
    """
    keys = list(keys)
    if _is_broadcast(per_key):
        return rows.join(per_key, keys, how)
    dealt = rows.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    repeated = per_key.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(repeated, [*keys, "__salt"], how).drop("__salt")
