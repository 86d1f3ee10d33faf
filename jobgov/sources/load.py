"""Loading the governance tables into columnar storage.

Each table is read, checked against its declared schema (a missing or
mistyped column fails the job before anything is written), and written in
full as Parquet: no row is dropped, deduplicated, trimmed or re-cased, nested
fields and lists are kept, and nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgov.sources.schemas import GOVERNANCE_TABLES
from jobgov.sources.tables import read_table


def load_governance_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write the four tables under ``target_dir/<table>`` and return
    ``(table_name, row_count)`` counted from what was written."""
    frames = {name: read_table(spark, source_dir, name) for name in GOVERNANCE_TABLES}
    counts = None
    for name, df in frames.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count"))
        counts = written if counts is None else counts.unionByName(written)
    return counts
