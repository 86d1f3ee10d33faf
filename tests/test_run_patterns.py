"""Running values over segments, and the one-line overview of a job."""

import random

from jobgov import runners
from jobgov.operators.running import last_before, running_total
from tests.compare import spark_rows


def test_running_values_equal_a_plain_loop(spark):
    # Made-up rows for the test: one group holds most of them, values are often null.
    rnd = random.Random(4)
    rows = [("hot" if rnd.random() < 0.8 else f"k{i % 5}", i // 40, i, rnd.choice([None, None, i]))
            for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, seg int, i int, v int").repartition(7)
    total, last, want = {}, {}, {}
    for k, _, i, v in rows:
        want[i] = (total.get(k, 0), last.get(k))
        total[k] = total.get(k, 0) + (v or 0)
        last[k] = v if v is not None else last.get(k)
    both = last_before(running_total(df, ["k"], "seg", ["i"], "v", "total"), ["k"], "seg", ["i"], "v", "last")
    assert {r.i: (r.total, r.last) for r in both.collect()} == want


def test_overview_lines(spark, data_root):
    base = f"{data_root}/odd"
    got = dict(spark_rows(runners.job_overview_report(spark, base)))
    rows = spark_rows(runners.job_overview(spark, base))
    assert len(got) == len(rows)
    for job, name, creator, deleted, state, start, manual, tasks, edges in rows:
        assert got[job] == (f"Job {job}: {name} | Creator: {creator} | Deleted: {deleted} | Status: {state} | "
                            f"Started: {start} | Manual: {manual} | Tasks: {tasks} | Lineage: {edges}")


def test_a_busy_job_is_spread_over_tasks(spark):
    """With a third of all rows in one job, no partition after the join holds most of them."""
    from pyspark.sql import functions as F

    from jobgov.operators.spread import spread_join

    # Made-up rows for the test: job 0 has a third of them.
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("job"))
    per_job = rows.groupBy("job").agg(F.max("id").alias("last"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(rows, per_job, ["job"])
        busy = joined.where("job = 0").groupBy(F.spark_partition_id()).count().collect()
        same = joined.exceptAll(rows.join(per_job, "job").select(joined.columns)).count()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert max(r["count"] for r in busy) < 0.5 * sum(r["count"] for r in busy)
    assert sum(r["count"] for r in busy) == rows.where("job = 0").count() and same == 0
