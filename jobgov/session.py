"""Spark session settings the library relies on.

Reports print timestamps as UTC wall-clock text, so the session time zone
must be UTC.  Iterative graph jobs cut their lineage with ``checkpoint()``,
which needs ``spark.checkpoint.dir`` on shared storage; on a cluster that
setting comes from the cluster and is never overridden here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: How Parquet files are written.  One report can take megabytes and answer thousands of requests.  Writers look at
#: their memory after every few rows, not only after hundreds, and store a text that comes back once for all its rows.
PARQUET_SETTINGS = {"parquet.page.size.row.check.min": "10", "parquet.page.size.row.check.max": "10",
                    "parquet.dictionary.page.size": str(256 << 20)}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every query in this library assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name, value in PARQUET_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(master: str | None = None, app_name: str = "jobgov",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


class CheckpointDirMissing(RuntimeError):
    """A cluster session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    Only a local-mode session that names none gets a fresh private folder;
    on a cluster a machine-local folder would be lost with its executor, so
    the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise CheckpointDirMissing(
                f"set {CHECKPOINT_CONF} to a folder on shared storage (HDFS, object store)")
        conf = tempfile.mkdtemp(prefix="jobgov-ckpt-")
        os.makedirs(conf, exist_ok=True)
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the session's shared checkpoint
    folder and read back: a lost executor rereads files, and the planner knows
    the true size."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
