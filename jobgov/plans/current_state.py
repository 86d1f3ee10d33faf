"""Current-state tables kept up to date from batches of a change log.

The state of a change log is "newest version per key", and merging a batch
into it is taking the newest version per key over the state and the batch.
That merge is idempotent, commutative and associative, so the result does
not depend on how the log was split into batches, in which order they came,
or whether a batch was applied twice.

Each merge writes a complete new snapshot ``<root>/version=<k>``; readers
take the newest snapshot that finished writing (it carries Spark's
``_SUCCESS`` marker), so a merge interrupted midway leaves the previous
snapshot current and simply runs again.  Older snapshots are kept for
time travel; removing them is left to the table's retention policy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobgov.functions import joined_keys
from jobgov.plans.versions import JOB_COLUMNS, JOB_VERSION_ORDER, task_version_order
from jobgov.operators.latest import latest_per_key
from jobgov.sources import schemas

_VERSION = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot numbers under ``root`` that finished writing."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        m = _VERSION.search(st.getPath().getName())
        if m and st.isDirectory():
            ok, _ = _fs(spark, f"{st.getPath().toString()}/_SUCCESS")
            if fs.exists(ok):
                out.append(int(m.group(1)))
    return sorted(out)


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot, or an empty table of ``schema``."""
    vs = _versions(spark, root)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/version={vs[-1]}")


def _write_next(spark: SparkSession, root: str, df: DataFrame) -> int:
    vs = _versions(spark, root)
    nxt = (vs[-1] + 1) if vs else 0
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={nxt}")
    return nxt


_JOB_STATE = schemas.JOBS


def merge_jobs_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge a batch of job change-log rows into the current-jobs table.

    Returns the number of the snapshot written.
    """
    state = read_snapshot(spark, root, _JOB_STATE)
    merged = latest_per_key(state.unionByName(batch.select(*_JOB_STATE.names)),
                            ["job_id"], JOB_VERSION_ORDER, list(JOB_COLUMNS))
    return _write_next(spark, root, merged)


def current_jobs_table(spark: SparkSession, root: str) -> DataFrame:
    """The current-jobs table: one row per job with its deletion flag."""
    return read_snapshot(spark, root, _JOB_STATE).select(
        "job_id", "name", "creator_user_name", "run_as_user_name", "creator_id",
        "change_time", "delete_time", "trigger_type", "paused",
        F.col("delete_time").isNotNull().alias("is_deleted"))


_TASK_STATE = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("task_key", T.StringType()),
    T.StructField("depends_on_keys", T.ArrayType(T.StringType())),
    T.StructField("change_time", T.TimestampType()),
])


def merge_tasks_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge a batch of task change-log rows into the current-tasks table.

    Deletion rows never replace a version: the state keeps each task's newest
    live version, which is what shows when the newest version is a deletion.
    """
    state = read_snapshot(spark, root, _TASK_STATE)
    live = batch.where(F.col("delete_time").isNull()).select(*_TASK_STATE.names)
    merged = latest_per_key(state.unionByName(live), ["job_id", "task_key"],
                            task_version_order(), ["depends_on_keys", "change_time"])
    return _write_next(spark, root, merged)


def current_tasks_table(spark: SparkSession, root: str) -> DataFrame:
    """The current-tasks table with the dependency text."""
    text = joined_keys("depends_on_keys")
    return read_snapshot(spark, root, _TASK_STATE).select(
        "job_id", "task_key", "depends_on_keys",
        F.when(text == F.lit(""), F.lit("none")).otherwise(text).alias("depends_on"))
