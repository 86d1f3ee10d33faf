"""Column-expression helpers shared by the queries and reports."""

from jobgov.functions.values import (
    FAILURE_STATES,
    bool_text,
    failed,
    first_non_empty,
    is_failure,
    joined_keys,
    null_as_zero,
    present,
    py_text,
    ts_text,
)

__all__ = [
    "FAILURE_STATES",
    "bool_text",
    "failed",
    "first_non_empty",
    "is_failure",
    "joined_keys",
    "null_as_zero",
    "present",
    "py_text",
    "ts_text",
]
