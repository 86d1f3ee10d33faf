"""Every report, for every job, against the one-job-at-a-time Python texts."""

import datetime as dt

import pytest

from jobgov import runners
from tests import brute
from tests.compare import assert_same_rows, spark_rows

AS_OF = dt.datetime(2026, 12, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, brute.World(base)


def each(ids, fn):
    return [(j, r) for j in ids for r in [fn(j)] if r is not None]


def test_creator_report(spark, world):
    base, w = world
    assert_same_rows(spark_rows(runners.creator_report(spark, base)), each(w.current, w.creator))


def test_status_report(spark, world):
    base, w = world
    assert_same_rows(spark_rows(runners.status_report(spark, base)), each(w.runs_by_id, w.status))


def test_history_report(spark, world):
    base, w = world
    assert_same_rows(spark_rows(runners.history_report(spark, base)),
                     each(w.runs_by_id, lambda j: w.history(j, 5)))


def test_sla_report(spark, world):
    base, w = world
    assert_same_rows(spark_rows(runners.sla_report(spark, base)),
                     each(w.runs_by_id, lambda j: w.sla(j, 900)))


def test_tasks_report(spark, world):
    base, w = world
    ids = {r["job_id"] for r in w.tasks}
    assert_same_rows(spark_rows(runners.tasks_report(spark, base)), each(ids, w.tasks_report))


def test_schedule_report(spark, world):
    base, w = world
    assert_same_rows(spark_rows(runners.schedule_report(spark, base)),
                     each(w.jobs_by_id, w.schedule))


def test_lineage_report(spark, world):
    base, w = world
    ids = {r[0] for r in w.lineage_rows()}
    assert_same_rows(spark_rows(runners.lineage_report(spark, base)),
                     each(ids, w.lineage_report))


def test_failure_report(spark, world):
    base, w = world
    want = w.failure_report(24, AS_OF) or "No failed jobs in the last 24 hours ✅"
    assert spark_rows(runners.failure_report(spark, base)) == [(24, want)]


def test_question_batch_matches_routed_requests(spark, world):
    base, w = world
    routed = []
    for q in brute.load(base, "questions"):
        op, job_id, name, n, hours, secs = brute.route(q["question"])
        routed.append({"request_id": q["request_id"], "thread_id": q["thread_id"], "op": op,
                       "job_id": job_id, "job_name": name, "n": n, "hours": hours,
                       "expected_seconds": secs})
    want = [r for r in w.answer(routed, AS_OF) if r[4] != "error"]
    got = spark_rows(runners.answer_question_batch(spark, base).where("status <> 'error'"))
    assert_same_rows(got, want)
