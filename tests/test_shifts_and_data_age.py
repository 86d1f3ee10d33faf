"""Duration shifts and the age of derived data against plain Python searches."""

from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from jobgov import runners
from jobgov.plans import lineage, run_patterns
from jobgov.sources import schemas
from tests import brute
from tests.compare import assert_same_rows, norm, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def best_split(seconds, least=10):
    """(number of earlier runs, their mean, the later mean) by exact squared differences."""
    def spread(part):
        return sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))
    splits = range(least, len(seconds) - least + 1)
    if not splits:
        return None
    k = min(splits, key=lambda k: (spread(seconds[:k]) + spread(seconds[k:]), k))
    before, after = (Fraction(sum(p), len(p)) for p in (seconds[:k], seconds[k:]))
    return None if before == after else (k, float(before), float(after))


def test_shifts_equal_trying_every_split(spark, base):
    jobs = defaultdict(list)
    for r in runners.run_outcomes(spark, base).collect():
        if r.final_state is not None and r.run_duration_seconds is not None:
            jobs[r.job_id].append((norm(r.first_start), r.run_id, r.run_duration_seconds))
    small = {job: sorted(rows) for job, rows in jobs.items() if len(rows) <= 400}
    want = []
    for job, rows in small.items():
        split = best_split([seconds for *_, seconds in rows])
        if split:
            k, before, after = split
            want.append((job, rows[k][0], k, len(rows) - k, norm(before), norm(after)))
    got = spark_rows(runners.duration_shifts(spark, base))
    assert want and len({r[0] for r in got}) == len(got)
    assert_same_rows([r for r in got if r[0] in small], want)


def test_shift_ties_and_large_durations(spark):
    # Made-up runs for the test: a is symmetric, so two splits tie; b never changes; c is a with a constant added.
    start = datetime(2026, 6, 1)
    durations = [5] * 10 + [9] * 3 + [5] * 10
    jobs = {"a": durations, "b": [7] * 30, "c": [d + 10**12 for d in durations], "d": [1] * 19}
    rows = [(job, f"r{i:03}", "SUCCEEDED", "CRON", start + timedelta(hours=i), start + timedelta(hours=i, minutes=1), d, None)
            for job, ds in jobs.items() for i, d in enumerate(ds)]
    runs = spark.createDataFrame(rows * 2, schemas.JOB_RUN_TIMELINE)
    got = {r.job_id: (r.shift_start, r.runs_before, r.runs_after) for r in run_patterns.duration_shifts(runs).collect()}
    assert got == {job: (start + timedelta(hours=10), 10, 13) for job in "ac"}


def data_age(events):
    """{table: (last write, freshest raw data)}, by going through the events in time order once."""
    targets = {dst for _, dst, _ in events}
    written, last, same_time = {}, {}, []
    now = None
    for at, src, dst in sorted((at, src, dst) for src, dst, at in events):
        if at != now:
            for table, raw in same_time:
                written[table] = max(raw, written.get(table, raw))
            now, same_time = at, []
        raw = written.get(src) if src in targets else at
        if raw is not None:
            same_time.append((dst, raw))
        last[dst] = at
    for table, raw in same_time:
        written[table] = max(raw, written.get(table, raw))
    return [(table, at, written.get(table)) for table, at in last.items()]


def job_edges(base):
    for r in brute.load(base, "table_lineage"):
        job = ((r["entity_metadata"] or {}).get("job_info") or {}).get("job_id")
        src, dst = r["source_table_full_name"], r["target_table_full_name"]
        if r["entity_type"] == "JOB" and job is not None and src and dst:
            yield src, dst, norm(r["event_time"])


def test_data_age_equals_a_pass_in_time_order(spark, base):
    assert_same_rows(spark_rows(runners.table_data_age(spark, base)), data_age(set(job_edges(base))))


def test_data_age_of_cycles_and_equal_times(spark):
    # Made-up events for the test: x and y feed each other, z only itself; w reads x at the very time of its write.
    day = lambda d: datetime(2026, 6, d)
    edges = [("raw", "x", day(1)), ("x", "y", day(2)), ("y", "x", day(3)), ("x", "w", day(1)), ("z", "z", day(4)), ("x", "y", day(9))]
    rows = [("JOB", {"job_info": {"job_id": "1"}}, src, dst, "u", at.date(), at) for src, dst, at in edges]
    got = spark_rows(lineage.table_data_age(spark.createDataFrame(rows * 2, schemas.TABLE_LINEAGE)))
    assert_same_rows(got, [("x", day(3), day(1)), ("y", day(9), day(1)), ("w", day(1), None), ("z", day(4), None)])


def test_data_age_moves_only_fresher_data_on(spark, monkeypatch):
    # Made-up events for the test: data goes along t0, t1, ... t6, a table a day.
    day = lambda i: datetime(2026, 6, 1 + i)
    rows = [("JOB", {"job_info": {"job_id": "1"}}, f"t{i}", f"t{i + 1}", "u", day(i).date(), day(i)) for i in range(6)]
    carried, greatest_before = [], lineage.greatest_before

    def counted(steps, *args):
        carried.append(steps.where("raw is not null").count())
        return greatest_before(steps, *args)

    monkeypatch.setattr(lineage, "greatest_before", counted)
    got = spark_rows(lineage.table_data_age(spark.createDataFrame(rows, schemas.TABLE_LINEAGE)))
    assert_same_rows(got, [(f"t{i + 1}", day(i), day(0)) for i in range(6)])
    assert carried[:-1] == [1] * (len(carried) - 1)
