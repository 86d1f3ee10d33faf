"""Cron and periodic fire times against a plain-Python cron matcher."""

import datetime as dt
from bisect import bisect_left
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from jobgov import runners
from jobgov.plans import schedules
from jobgov.sources import schemas

NAMES_M = {n: i + 1 for i, n in enumerate(schedules.MONTH_NAMES)}
NAMES_D = {n: i for i, n in enumerate(schedules.DAY_NAMES)}


def field_values(text, lo, hi, names=None):
    out = set()
    for item in text.upper().split(","):
        if names:
            for n, v in names.items():
                item = item.replace(n, str(v))
        step, stepped = 1, "/" in item
        if stepped:
            item, s = item.split("/")
            step = int(s)
        if item in ("*", "?"):
            a, b = lo, hi
        elif "-" in item:
            a, b = map(int, item.split("-"))
        else:
            a = int(item)
            b = hi if stepped else a
        out |= {v for v in range(a, b + 1, step) if lo <= v <= hi}
    return out


def matches(cron, local):
    f = cron.split()
    unix = len(f) == 5
    if unix:
        f = ["0"] + f
    sec, mi, hr, dom, mon, dow = f[:6]
    if unix:
        days = {v % 7 for v in field_values(dow, 0, 7, NAMES_D)}
    else:
        days = {v - 1 for v in field_values(dow, 1, 7, {k: v + 1 for k, v in NAMES_D.items()})}
    weekday = (local.isoweekday()) % 7
    dom_ok = local.day in field_values(dom, 1, 31)
    dow_ok = weekday in days
    dom_any, dow_any = dom in ("*", "?"), dow in ("*", "?")
    day_ok = (True if dom_any and dow_any else dow_ok if dom_any else dom_ok if dow_any
              else dom_ok or dow_ok)
    return (local.second in field_values(sec, 0, 59) and local.minute in field_values(mi, 0, 59)
            and local.hour in field_values(hr, 0, 23) and local.month in field_values(
                mon, 1, 12, NAMES_M) and day_ok)


def zone(tz):
    return ZoneInfo(tz if tz else "UTC")


def test_cron_fire_times_match_and_skip_nothing(spark, sf001):
    snap = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = runners.next_scheduled_runs(spark, sf001).where("trigger_type = 'CRON'").collect()
    assert rows
    by_job = {}
    for r in rows:
        by_job.setdefault(r.job_id, []).append(r)
    for job, rs in by_job.items():
        rs.sort(key=lambda r: r.fire_rank)
        assert [r.fire_rank for r in rs] == list(range(1, len(rs) + 1))
        times = [r.fire_time.replace(tzinfo=dt.timezone.utc) for r in rs]
        assert times[0] > snap and times == sorted(set(times))
        cron, tz = rs[0].schedule, zone(rs[0].timezone)
        for t in times:
            assert matches(" ".join(cron.split()), t.astimezone(tz)), (job, cron, t)
        # Nothing matches between consecutive fires (checked minute by minute
        # when the gap is short).
        for a, b in zip([snap] + times, times):
            if (b - a) <= dt.timedelta(hours=6):
                t = a + dt.timedelta(minutes=1) - dt.timedelta(seconds=a.second)
                while t < b - dt.timedelta(seconds=59):
                    assert not matches(" ".join(cron.split()), t.astimezone(tz)), (job, cron, t)
                    t += dt.timedelta(minutes=1)


def test_hand_made_schedules(spark):
    # Made-up job versions for the test.
    rows = [
        ("a", "0 30 8 1 * ?", "UTC", None),
        ("b", "*/5 * * * *", "Asia/Kolkata", None),
        ("c", "0 0 7 ? * MON-FRI", "America/New_York", None),
        ("d", "0 0 12 ? JAN,JUL SUN", None, None),
        ("e", "0 0 L * ?", "UTC", None),
        ("f", None, None, (6, "HOURS")),
    ]
    data = [(j, "CRON" if c else "PERIODIC", False, dt.datetime(2026, 1, 1, 0, 0, 0),
             {"schedule": {"quartz_cron_expression": c, "timezone_id": tz} if c else None,
              "periodic": {"interval": p[0], "units": p[1]} if p else None})
            for j, c, tz, p in rows]
    schema = ("job_id string, trigger_type string, paused boolean, change_time timestamp, "
              "trigger struct<schedule: struct<quartz_cron_expression: string, timezone_id: "
              "string>, periodic: struct<interval: int, units: string>>")
    df = spark.createDataFrame(data, schema)
    for c in ("name", "creator_user_name", "run_as_user_name", "creator_id"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("delete_time", F.lit(None).cast("timestamp"))
    got = {}
    for r in schedules.next_scheduled_runs(
            df, F.to_timestamp(F.lit("2026-12-01 00:00:00")), 3).collect():
        got.setdefault(r.job_id, []).append(r.fire_time)
    ts = dt.datetime
    assert sorted(got["a"]) == [ts(2026, 12, 1, 8, 30), ts(2027, 1, 1, 8, 30), ts(2027, 2, 1, 8, 30)]
    # Strictly after the snapshot; a +5:30 offset keeps the 5-minute grid.
    assert sorted(got["b"]) == [ts(2026, 12, 1, 0, 5), ts(2026, 12, 1, 0, 10), ts(2026, 12, 1, 0, 15)]
    # 2026-12-01 is a Tuesday; 07:00 in New York is 12:00 UTC in winter.
    assert sorted(got["c"]) == [ts(2026, 12, 1, 12), ts(2026, 12, 2, 12), ts(2026, 12, 3, 12)]
    assert sorted(got["d"]) == [ts(2027, 1, 3, 12), ts(2027, 1, 10, 12), ts(2027, 1, 17, 12)]
    assert "e" not in got
    # Every 6 hours from 2026-01-01 00:00: the next ones after the snapshot.
    assert sorted(got["f"]) == [ts(2026, 12, 1, 6), ts(2026, 12, 1, 12), ts(2026, 12, 1, 18)]


def test_missed_runs_are_all_fire_times_without_a_nearby_run(spark, sf001):
    """The whole result, from every fire time and a sorted list of each job's run starts."""
    t = runners._tables(spark, sf001)
    span = [F.to_timestamp(F.lit(day)) for day in ("2026-11-01", "2026-12-01")]
    starts = {}
    for r in t.runs.groupBy("job_id", "run_id").agg(F.min("period_start_time").alias("s")).collect():
        starts.setdefault(r.job_id, []).append(r.s)
    for times in starts.values():
        times.sort()

    def missed(job, fire):
        times = starts.get(job, [])
        at = bisect_left(times, fire - dt.timedelta(minutes=5))
        return at == len(times) or times[at] > fire + dt.timedelta(minutes=30)

    fires = [(r.job_id, r.fire_time) for r in schedules.fire_times_between(t.jobs, *span).collect()]
    want = {f for f in fires if missed(*f)}
    got = [(r.job_id, r.fire_time) for r in runners.missed_schedule_runs(spark, sf001).collect()]
    assert 0 < len(want) < len(fires) and len(got) == len(want) and set(got) == want


def test_rare_schedules_fire_as_often_as_asked(spark):
    """Yearly, leap-day, single-year and wrapped schedules, and two versions at one instant, made up for the test."""
    crons = {"yearly": "0 0 6 1 1 ?", "leap": "0 0 0 29 2 ?", "later": "0 0 12 1 * ? 2030", "night": "0 30 22-2 * * ?"}
    when = dt.datetime(2026, 1, 1)
    rows = [(name, name, None, None, None, when, None, "CRON", False, ((cron, "UTC"), None))
            for name, cron in crons.items()]
    tied = [("tied", name, None, None, None, when, None, "CRON", False, ((f"0 0 {hour} 1 12 ?", "UTC"), None))
            for name, hour in (("a", 6), ("b", 9))]
    schema = ("job_id string, name string, creator_user_name string, run_as_user_name string, creator_id string, "
              "change_time timestamp, delete_time timestamp, trigger_type string, paused boolean, "
              "trigger struct<schedule: struct<quartz_cron_expression: string, timezone_id: string>, "
              "periodic: struct<interval: int, units: string>>")
    as_of = F.lit("2026-12-01 00:00:00").cast("timestamp")
    found = {}
    for r in schedules.next_scheduled_runs(spark.createDataFrame(rows, schema), as_of).orderBy("fire_rank").collect():
        found.setdefault(r.job_id, []).append(r.fire_time)
    assert [t.year for t in found["yearly"]] == [2027, 2028, 2029, 2030, 2031]
    assert [t.year for t in found["leap"]] == [2028, 2032, 2036, 2040, 2044]
    assert [(t.year, t.month) for t in found["later"]] == [(2030, m) for m in range(1, 6)]
    assert [t.hour for t in found["night"]] == [0, 1, 2, 22, 23]
    for order in (tied, tied[::-1]):
        fires = schedules.fire_times_between(spark.createDataFrame(order, schema), as_of, as_of + F.expr("interval 2 days"))
        assert [r.fire_time.hour for r in fires.collect()] == [9]


def test_last_nearest_and_counted_weekdays(spark):
    """Schedules made up for the test, with their first fires after 2026-12-01."""
    fires = {
        "0 0 6 L * ?": ["2026-12-31", "2027-01-31", "2027-02-28"],
        "0 0 6 L-2 * ?": ["2026-12-29", "2027-01-29", "2027-02-26"],
        "0 0 6 LW * ?": ["2026-12-31", "2027-01-29", "2027-02-26"],
        "0 0 6 1W 5,8 ?": ["2027-05-03", "2027-08-02", "2028-05-01"],
        "0 0 6 ? * FRIL": ["2026-12-25", "2027-01-29", "2027-02-26"],
        "0 0 6 ? * 2#5": ["2027-03-29", "2027-05-31", "2027-08-30"],
    }
    rows = [(cron, None, None, None, None, dt.datetime(2026, 1, 1), None, "CRON", False, ((cron, "UTC"), None))
            for cron in fires]
    jobs = spark.createDataFrame(rows, (
        "job_id string, name string, creator_user_name string, run_as_user_name string, creator_id string, "
        "change_time timestamp, delete_time timestamp, trigger_type string, paused boolean, "
        "trigger struct<schedule: struct<quartz_cron_expression: string, timezone_id: string>, "
        "periodic: struct<interval: int, units: string>>"))
    got = {}
    for r in schedules.next_scheduled_runs(jobs, F.lit("2026-12-01 00:00:00").cast("timestamp"), 3).orderBy("fire_rank").collect():
        got.setdefault(r.job_id, []).append(str(r.fire_time.date()))
    assert got == fires


def test_late_runs_answer_and_fire_times_stay_out_of_broadcasts(spark):
    # Made up for the test: one job that fires every hour and whose only run starts 100 minutes after 02:00.
    trigger = {"schedule": {"quartz_cron_expression": "0 0 * * * ?", "timezone_id": "UTC"}, "periodic": None}
    jobs = spark.createDataFrame([("a", None, None, None, None, dt.datetime(2026, 1, 1), None, "CRON", False, trigger)], schemas.JOBS)
    start = dt.datetime(2026, 6, 1, 3, 40)
    runs = spark.createDataFrame([("a", "r", "SUCCEEDED", "CRON", start, start + dt.timedelta(minutes=1), 60, None)],
                                 schemas.JOB_RUN_TIMELINE)
    span = [F.to_timestamp(F.lit(f"2026-06-01 {hour}:00:00")) for hour in ("00", "06")]
    missed = schedules.missed_schedule_runs(jobs, runs, *span, late_minutes=180)
    assert sorted(r.fire_time.hour for r in missed.collect()) == [0, 4, 5]
    # Broadcast fire times would pass through the driver.
    plan = missed._jdf.queryExecution().sparkPlan().toString()
    assert "fire_time" in plan and not any("hour" in line or "bucket" in line for line in plan.splitlines() if "BroadcastHashJoin" in line)
