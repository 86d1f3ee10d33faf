"""Merging change-log batches in any split, order or repetition."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobgov import runners
from jobgov.plans import current_state as cs
from jobgov.sources.tables import GovernanceTables
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def batches(df, n):
    """Split in arrival order into n batches by row position."""
    idx = df.withColumn("__i", F.monotonically_increasing_id())
    ranks = idx.withColumn("__b", F.ntile(n).over(Window.orderBy("__i")))
    return [ranks.where(F.col("__b") == i + 1).drop("__i", "__b") for i in range(n)]


def test_jobs_merge_any_split_and_replay(spark, base):
    t = GovernanceTables.from_dir(spark, base)
    root = tempfile.mkdtemp(prefix="cur-jobs-", dir="/tmp")
    parts = batches(t.jobs, 3)
    for b in [parts[2], parts[0], parts[1], parts[0]]:
        cs.merge_jobs_batch(spark, root, b)
    want = spark_rows(runners.current_jobs_merge(spark, base))
    assert_same_rows(spark_rows(cs.current_jobs_table(spark, root)), want)
    cs.merge_jobs_batch(spark, root, parts[1])
    assert_same_rows(spark_rows(cs.current_jobs_table(spark, root)), want)


def test_tasks_merge_any_split_and_replay(spark, base):
    t = GovernanceTables.from_dir(spark, base)
    root = tempfile.mkdtemp(prefix="cur-tasks-", dir="/tmp")
    parts = batches(t.tasks, 4)
    for b in [parts[3], parts[1], parts[1], parts[0], parts[2]]:
        cs.merge_tasks_batch(spark, root, b)
    want = spark_rows(runners.current_tasks(spark, base))
    assert_same_rows(spark_rows(cs.current_tasks_table(spark, root)), want)


def test_deleted_task_shows_previous_live_version(spark):
    # Made-up change log of one job for the test.
    rows = [("j", "load", ["a"], "2024-01-01 00:00:00", None),
            ("j", "load", ["b"], "2024-01-02 00:00:00", None),
            ("j", "load", ["b"], "2024-01-03 00:00:00", "2024-01-03 00:00:00")]
    df = spark.createDataFrame(rows, "job_id string, task_key string, depends_on_keys "
                                     "array<string>, change_time string, delete_time string")
    df = df.select("job_id", "task_key", "depends_on_keys",
                   F.to_timestamp("change_time").alias("change_time"),
                   F.to_timestamp("delete_time").alias("delete_time"))
    root = tempfile.mkdtemp(prefix="cur-tasks-", dir="/tmp")
    cs.merge_tasks_batch(spark, root, df.where("change_time < '2024-01-03'"))
    cs.merge_tasks_batch(spark, root, df.where("change_time >= '2024-01-03'"))
    got = cs.current_tasks_table(spark, root).collect()
    assert [(r.task_key, r.depends_on) for r in got] == [("load", "b")]


def test_load_rejects_missing_column(spark, tmp_path):
    from jobgov.sources.load import load_governance_tables
    from jobgov.sources.tables import SchemaMismatch

    src = tmp_path / "src"
    src.mkdir()
    # Made-up tables for the test: jobs without its creator_id column.
    spark.createDataFrame([("1", "x")], "job_id string, name string").write.parquet(
        str(src / "jobs.parquet"))
    with pytest.raises(SchemaMismatch):
        load_governance_tables(spark, str(src), str(tmp_path / "out"))
