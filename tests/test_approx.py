"""Approximate summaries stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from jobgov import runners
from jobgov.sources.tables import GovernanceTables


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def within(est, exact, share):
    return abs(est - exact) <= share * exact + 1


def check_counts(pairs):
    errs = [within(e, x, 0.05) for e, x in pairs]
    assert all(within(e, x, 0.10) for e, x in pairs)
    assert sum(errs) >= 0.95 * len(errs)


def test_distinct_runs(spark, base):
    runs = GovernanceTables.from_dir(spark, base).runs
    exact = {r[0]: r[1:] for r in runs.groupBy("job_id").agg(
        F.count(F.lit(1)), F.countDistinct("run_id")).collect()}
    got = runners.approx_distinct_runs(spark, base).collect()
    assert {r.job_id for r in got} == set(exact)
    assert all(r.timeline_rows == exact[r.job_id][0] for r in got)
    check_counts([(r.distinct_runs, exact[r.job_id][1]) for r in got])


def test_table_reader_counts(spark, base):
    from jobgov.plans.lineage import reads

    r = reads(GovernanceTables.from_dir(spark, base).lineage)
    exact = {x[0]: x[1:] for x in r.groupBy("table_name").agg(
        F.count(F.lit(1)), F.countDistinct("job_id")).collect()}
    got = runners.approx_table_reader_counts(spark, base).collect()
    assert {x.table_name for x in got} == set(exact)
    assert all(x.read_events == exact[x.table_name][0] for x in got)
    check_counts([(x.reader_jobs, exact[x.table_name][1]) for x in got])


def test_duration_percentiles(spark, base):
    runs = GovernanceTables.from_dir(spark, base).runs
    sample = {}
    for r in runs.where("result_state is not null and run_duration_seconds is not null") \
            .select("job_id", "run_duration_seconds").collect():
        sample.setdefault(r[0], []).append(r[1])
    got = runners.approx_duration_percentiles(spark, base).collect()
    assert {r.job_id for r in got} == set(sample)
    for r in got:
        vals = sorted(sample[r.job_id])
        n = len(vals)
        assert r.rows == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - rank) for k in ranks) <= tol


def test_top_failing_jobs(spark, base):
    runs = GovernanceTables.from_dir(spark, base).runs
    counts = dict(runs.where(F.col("result_state").isin("ERROR", "FAILED", "TIMEDOUT"))
                  .groupBy("job_id").count().collect())
    total = sum(counts.values())
    got = runners.approx_top_failing_jobs(spark, base).collect()
    assert len(got) == min(20, len(counts))
    assert len({r.job_id for r in got}) == len(got)
    ordered = sorted(counts.values(), reverse=True)
    kth = ordered[min(20, len(ordered)) - 1]
    listed = {r.job_id for r in got}
    for r in got:
        assert abs(r.failure_rows - counts[r.job_id]) <= 0.001 * total
        assert counts[r.job_id] >= kth - 0.002 * total
    for j, c in counts.items():
        if c > kth + 0.002 * total:
            assert j in listed
