"""Reading the governance tables with checked schemas.

Tables are read from Parquet files named ``<table>.parquet`` under a base
directory, or from any DataFrame the caller already has.  Each table is
checked against its declared schema: a missing column or a column of the
wrong type fails the read.  Identifier columns stored as numbers are read as
text and timestamps without a time zone are read as UTC instants, so every
query sees one set of types.  Nothing else is changed: no rows are dropped,
trimmed or re-cased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobgov.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with the wrong type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)


def _coerce(name: str, col: str, actual: T.DataType, wanted: T.DataType,
            identifier: bool):
    """Column expression turning ``actual`` into ``wanted``, or raise."""
    c = F.col(col)
    if actual == wanted:
        return c
    if identifier and isinstance(wanted, T.StringType) and isinstance(actual, _NUMERIC):
        return c.cast("string")
    if isinstance(wanted, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        # A zone-less timestamp in these exports is UTC wall-clock time; the
        # library runs its sessions in UTC (jobgov.session.configure).
        return c.cast("timestamp")
    if isinstance(wanted, T.LongType) and isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(wanted, T.IntegerType) and isinstance(actual, (T.ShortType, T.ByteType)):
        return c.cast("int")
    if _same_shape(actual, wanted):
        return c.cast(wanted)
    raise SchemaMismatch(
        f"{name}.{col} has type {actual.simpleString()}, expected {wanted.simpleString()}")


def _same_shape(actual: T.DataType, wanted: T.DataType) -> bool:
    """Nested types that differ only in nullability or timestamp kind."""
    if isinstance(actual, T.StructType) and isinstance(wanted, T.StructType):
        if [f.name for f in actual.fields] != [f.name for f in wanted.fields]:
            return False
        return all(_same_shape(a.dataType, w.dataType)
                   for a, w in zip(actual.fields, wanted.fields))
    if isinstance(actual, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return _same_shape(actual.elementType, wanted.elementType)
    if isinstance(wanted, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        return True
    return type(actual) is type(wanted)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name``.

    Returns the declared columns in declared order with declared types.
    Raises :class:`SchemaMismatch` for a missing or mistyped column.
    """
    declared: T.StructType = schemas.SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name} lacks required column(s): {', '.join(missing)}")
    ids = schemas.IDENTIFIERS.get(name, ())
    cols = [_coerce(name, f.name, present[f.name], f.dataType, f.name in ids).alias(f.name)
            for f in declared.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and conform it to its schema; a base
    ``catalog:<schema>`` names the catalog tables ``<schema>.<name>`` instead."""
    if base_dir.startswith("catalog:"):
        return conform(spark.table(f"{base_dir.removeprefix('catalog:')}.{name}"), name)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), name)


@dataclass(frozen=True)
class GovernanceTables:
    """The four governance tables, conformed to their declared schemas."""

    jobs: DataFrame
    runs: DataFrame
    tasks: DataFrame
    lineage: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "GovernanceTables":
        return cls(
            jobs=read_table(spark, base_dir, "jobs"),
            runs=read_table(spark, base_dir, "job_run_timeline"),
            tasks=read_table(spark, base_dir, "job_tasks"),
            lineage=read_table(spark, base_dir, "table_lineage"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, jobs: str, runs: str, tasks: str,
                     lineage: str) -> "GovernanceTables":
        """Bind the bundle to catalog tables by name."""
        return cls(
            jobs=conform(spark.table(jobs), "jobs"),
            runs=conform(spark.table(runs), "job_run_timeline"),
            tasks=conform(spark.table(tasks), "job_tasks"),
            lineage=conform(spark.table(lineage), "table_lineage"),
        )
