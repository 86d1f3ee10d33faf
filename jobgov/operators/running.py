"""Running values over groups of any size.

A window over a whole group runs in one task, so a group with a third of all
rows would hold up everything.  Here the caller cuts each group into
consecutive segments (such as days): windows run within a segment, and what
earlier segments pass on comes from a table of one row per segment.

``segment`` and ``order`` name columns that ascend in the group's order (nulls
first); a later segment's rows all come after an earlier one's.  Keys and
segments must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def day_number(time: str) -> Column:
    """Days from 1970-01-01 to a timestamp (UTC): a segment for time order."""
    return F.floor(F.unix_seconds(time) / DAY_SECONDS)


def _before(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def running_total(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str],
                  value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's rows before this one."""
    keys, zero = list(keys), F.lit(0)
    sums = df.groupBy(*keys, segment).agg(F.sum(value).alias("__sum"))
    carried = sums.select(*keys, segment, F.sum("__sum").over(_before(keys, [segment])).alias("__carried"))
    within = F.sum(value).over(_before([*keys, segment], order))
    return (df.withColumn("__within", within).join(carried, [*keys, segment])
            .withColumn(out, F.coalesce("__within", zero) + F.coalesce("__carried", zero))
            .drop("__within", "__carried"))


def last_before(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str],
                value: str, out: str) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` among the group's rows before this one."""
    keys = list(keys)
    newest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("__value"))))
    lasts = df.groupBy(*keys, segment).agg(newest["__value"].alias("__last"))
    carried = lasts.select(*keys, segment, F.last("__last", ignorenulls=True).over(
        _before(keys, [segment])).alias("__carried"))
    within = F.last(value, ignorenulls=True).over(_before([*keys, segment], order))
    return (df.withColumn("__within", within).join(carried, [*keys, segment])
            .withColumn(out, F.coalesce("__within", "__carried"))
            .drop("__within", "__carried"))


def greatest_before(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str],
                    value: str, out: str) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among the group's rows before this one, null if there is none."""
    keys = list(keys)
    tops = df.groupBy(*keys, segment).agg(F.max(value).alias("__top"))
    carried = tops.select(*keys, segment, F.max("__top").over(_before(keys, [segment])).alias("__carried"))
    within = F.max(value).over(_before([*keys, segment], order))
    return (df.withColumn("__within", within).join(carried, [*keys, segment])
            .withColumn(out, F.greatest("__within", "__carried"))
            .drop("__within", "__carried"))
