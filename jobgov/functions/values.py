"""Scalar column helpers: fallbacks, failure test and value printing.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result states that count as a failed run: exact spelling and case.
FAILURE_STATES = ("ERROR", "FAILED", "TIMEDOUT")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c) -> Column:
    """True when a text value is neither null nor the empty string."""
    c = _c(c)
    return c.isNotNull() & (c != F.lit(""))


def first_non_empty(*cols, default: str | None = None) -> Column:
    """First value that is neither null nor '' (spaces count as a value)."""
    exprs = [F.nullif(_c(c), F.lit("")) for c in cols]
    if default is not None:
        exprs.append(F.lit(default))
    return F.coalesce(*exprs)


def null_as_zero(c) -> Column:
    """A null count or duration read as 0."""
    return F.coalesce(_c(c), F.lit(0).cast("bigint"))


def is_failure(c) -> Column:
    """The run state is exactly one of the failure states (null is False)."""
    return F.coalesce(_c(c).isin(*FAILURE_STATES), F.lit(False))


def failed(c) -> Column:
    """Filter form of :func:`is_failure`: a plain ``IN`` that reaches the
    Parquet scan as a pushed filter (null rows drop out of a filter anyway)."""
    return _c(c).isin(*FAILURE_STATES)


def joined_keys(c) -> Column:
    """Non-null elements of a key list joined with ', ', '' when none."""
    return F.coalesce(F.array_join(_c(c), ", "), F.lit(""))


def ts_text(c) -> Column:
    """Timestamp printed as ``yyyy-MM-dd HH:mm:ss[.ffffff]``; null prints None.

    The fraction appears only when it is not zero, with all six digits.
    The text is UTC whatever the session time zone.
    """
    c = _c(c)
    base = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    frac = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    text = F.when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    return F.coalesce(text, F.lit("None"))


def py_text(c) -> Column:
    """Value as text the way the reports print it: null as None, booleans
    as True/False, numbers and strings as stored, dates as yyyy-MM-dd."""
    c = _c(c)
    return F.coalesce(c.cast("string"), F.lit("None"))


def bool_text(c) -> Column:
    """Boolean printed as True, False or None."""
    c = _c(c)
    return F.when(c.isNull(), F.lit("None")).when(c, F.lit("True")).otherwise(F.lit("False"))
