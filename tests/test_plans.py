"""Plan shape and result properties of the core lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobgov.plans import lineage, lookups, reports, requests
from jobgov.sources import schemas
from jobgov.sources.tables import GovernanceTables, read_table
from tests.compare import assert_same_rows, spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return GovernanceTables.from_dir(spark, f"{data_root}/sf0.01")


def test_job_filter_reaches_the_scan(tables):
    p = plan(lookups.latest_run_status(tables.runs, job_id="42"))
    assert "EqualTo(job_id,42)" in p
    p = plan(lookups.job_creators(tables.jobs, job_id="42"))
    assert "EqualTo(job_id,42)" in p


def test_lookback_reaches_the_scan(tables):
    p = plan(lookups.recent_failures(tables.runs, tables.jobs, as_of="2026-12-01 00:00:00"))
    assert "GreaterThanOrEqual(period_start_time" in p
    assert "In(result_state" in p


def test_history_limits_each_job_on_both_sides_of_the_shuffle(tables):
    p = plan(lookups.run_history(tables.runs, 5))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_latest_versions_combine_before_the_shuffle(tables):
    p = plan(lookups.latest_run_status(tables.runs))
    assert "partial_max(struct(" in p


def test_no_python_or_cartesian_nodes(spark, tables, data_root):
    reqs = read_table(spark, f"{data_root}/sf0.01", "requests")
    dfs = [lookups.job_ids_by_name(tables.jobs), lookups.job_creators(tables.jobs),
           lookups.latest_run_status(tables.runs), lookups.run_history(tables.runs),
           lookups.recent_failures(tables.runs, tables.jobs),
           lookups.sla_check(tables.runs), lookups.current_tasks(tables.tasks),
           lookups.job_schedules(tables.jobs), lookups.job_lineage(tables.lineage),
           reports.history_report(lookups.run_history(tables.runs)),
           requests.answer_requests(reqs, tables, as_of="2026-12-01 00:00:00")]
    for df in dfs:
        p = plan(df)
        assert not any(n in p for n in PYTHON_NODES)
        assert "CartesianProduct" not in p


def test_filtering_all_jobs_equals_the_single_job_lookup(tables):
    ids = [r[0] for r in tables.runs.select("job_id").distinct().orderBy("job_id").limit(5)
           .collect()]
    ids.append("900006429576152")
    everyone = lookups.run_history(tables.runs, 5)
    for j in ids:
        assert_same_rows(spark_rows(everyone.where(F.col("job_id") == j)),
                         spark_rows(lookups.run_history(tables.runs, 5, job_id=j)))


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(tables, parts):
    shuffled = GovernanceTables(
        jobs=tables.jobs.repartition(parts),
        runs=tables.runs.orderBy(F.rand(3)).repartition(parts),
        tasks=tables.tasks.repartition(parts),
        lineage=tables.lineage.repartition(parts))
    for fn in (lambda t: reports.status_report(lookups.latest_run_status(t.runs)),
               lambda t: reports.history_report(lookups.run_history(t.runs)),
               lambda t: reports.tasks_report(lookups.current_tasks(t.tasks)),
               lambda t: reports.lineage_report(lookups.job_lineage(t.lineage, ordered=False)),
               lambda t: reports.failure_report(lookups.recent_failures(
                   t.runs, t.jobs, 72, "2026-12-01 00:00:00", ordered=False), 72),
               lambda t: lookups.job_ids_by_name(t.jobs),
               lambda t: lookups.job_schedules(t.jobs)):
        assert_same_rows(spark_rows(fn(shuffled)), spark_rows(fn(tables)))


def test_deep_history_requests_are_complete_and_change_no_setting(spark, tables):
    # Made-up requests for the test: a deep and a shallow history of one job.
    reqs = spark.createDataFrame(
        [(1, "t", "run_history", "900006429576152", None, 1500, None, None),
         (2, "t", "run_history", "900006429576152", None, 3, None, None)],
        "request_id bigint, thread_id string, op string, job_id string, job_name string, "
        "n int, hours int, expected_seconds bigint")
    limit = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    text, short = [r.answer for r in requests.answer_requests(
        reqs, tables, as_of="2026-12-01 00:00:00").orderBy("request_id").collect()]
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == limit
    rows = tables.runs.where(F.col("job_id") == "900006429576152").count()
    assert text.startswith("Last 1500 runs for job 900006429576152:")
    assert text.count("\n  Run ") == min(1500, rows)
    assert short.split("\n")[2:] == text.split("\n")[2:5]


def test_report_text_ignores_the_session_time_zone(spark, tables):
    want = spark_rows(reports.status_report(lookups.latest_run_status(tables.runs)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(reports.status_report(lookups.latest_run_status(tables.runs)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, want)


def test_writes_outside_jobs_of_own_rows(spark):
    # Made-up lineage events for the test: a notebook writes a table of a job and one of its own.
    day = dt.datetime(2026, 6, 1)
    job = {"job_info": {"job_id": "1"}}
    rows = [("JOB", job, None, "a", "ann", day.date(), day), ("NOTEBOOK", None, None, "a", "bob", day.date(), day),
            ("NOTEBOOK", None, None, "b", "bob", day.date(), day)]
    got = lineage.writes_outside_jobs(spark.createDataFrame(rows * 2, schemas.TABLE_LINEAGE)).collect()
    assert [(r.table_name, r.entity_type, r.created_by, r.writes, r.last_write_time, r.last_job_write_time) for r in got] == [
        ("a", "NOTEBOOK", "bob", 1, day, day)]
