"""Fire times of job schedules: the next runs after the snapshot, and
scheduled times in a span that no run answered.

Cron expressions are evaluated with Spark's array functions, JVM-side:
each field is expanded into the sorted array of values it allows, candidate
days are filtered by month and day-of-month / day-of-week, and the day's
times are the product of hours, minutes and seconds.  Fire times are built
as wall-clock times in the job's time zone and converted to UTC.

Supported syntax: Quartz (seconds minutes hours day-of-month month
day-of-week [year]) and five-field Unix cron (minutes hours day-of-month
month day-of-week); per field ``*``, ``?``, numbers, ranges ``a-b``, steps
``*/n``, ``a/n``, ``a-b/n``, lists, and month and weekday names; as a whole day
field also ``L``, ``L-n``, ``nW`` and ``LW`` (last day, days before it, nearest and
last weekday) and ``nL`` and ``n#k`` (the month's last and k-th such weekday).
A missing or empty time zone means UTC.  A periodic trigger fires every
``interval`` HOURS, DAYS or WEEKS counted from the change that set it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobgov.functions import present
from jobgov.operators.latest import latest_per_key
from jobgov.plans.versions import JOB_VERSION_ORDER, live_jobs

# Month and weekday names as they appear in cron expressions.
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
DAY_NAMES = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")

UNIT_SECONDS = {"HOURS": 3600, "DAYS": 86400, "WEEKS": 604800}
DOM_RULE = r"^(L|LW|L-\d+|\d+W)$"
DOW_RULE = r"^[1-7](L|#[1-5])$"
LAST_YEAR = 2099    # the last year that a cron expression can name


def _names_to_numbers(field: Column, names, first: int) -> Column:
    out = F.upper(field)
    for i, name in enumerate(names):
        out = F.regexp_replace(out, name, str(first + i))
    return out


def expand_field(field: Column, lo: int, hi: int) -> Column:
    """Sorted array of the values a cron field allows within [lo, hi];
    null when the field uses syntax outside the supported set."""
    def item_values(item: Column) -> Column:
        base = F.regexp_extract(item, r"^([^/]*)", 1)
        step_txt = F.regexp_extract(item, r"/(\d+)$", 1)
        step = F.when(step_txt == "", F.lit(1)).otherwise(step_txt.cast("int"))
        is_any = base.isin("*", "?")
        a = F.when(is_any, F.lit(lo)).otherwise(F.regexp_extract(base, r"^(\d+)", 1).cast("int"))
        b = (F.when(is_any, F.lit(hi))
             .when(base.rlike(r"^\d+-\d+$"), F.regexp_extract(base, r"-(\d+)$", 1).cast("int"))
             .when(item.contains("/"), F.lit(hi))
             .otherwise(a))
        ok = item.rlike(r"^(\*|\?|\d+(-\d+)?)(/\d+)?$") & (step > 0)
        wraps = base.contains("-") & (a > b) & (a <= hi)   # such as 22-2 hours
        seq = (F.when(ok & (a <= b), F.sequence(a, b))
               .when(ok & wraps, F.sequence(a, b + (hi - lo + 1)))
               .when(ok, F.array().cast("array<int>")))
        return F.transform(F.filter(seq, lambda x: (x - a) % step == 0),
                           lambda x: F.when(wraps & (x > hi), x - (hi - lo + 1)).otherwise(x))

    values = F.flatten(F.transform(F.split(field, ","), item_values))
    return F.array_sort(F.array_distinct(
        F.filter(values, lambda x: (x >= F.lit(lo)) & (x <= F.lit(hi)))))


def parse_cron(cron: Column) -> Column:
    """Struct of allowed seconds, minutes, hours, days of month, months and
    weekdays (1 = Sunday), plus whether each day field is unrestricted."""
    parts = F.split(F.trim(F.regexp_replace(cron, r"\s+", " ")), " ")
    n = F.size(parts)
    unix = n == 5
    quartz = (n == 6) | (n == 7)

    def part(q_idx: int, u_idx: int) -> Column:
        return F.when(unix, parts[u_idx]).when(quartz, parts[q_idx])

    sec = F.when(unix, F.lit("0")).when(quartz, parts[0])
    dom_f, dow_f = part(3, 2), part(5, 4)
    months = expand_field(_names_to_numbers(part(4, 3), MONTH_NAMES, 1), 1, 12)
    dow_n = _names_to_numbers(dow_f, DAY_NAMES, 1)
    dow_n = F.when(dow_n == "L", "7").otherwise(dow_n)
    dom_rule = F.when(quartz & F.upper(dom_f).rlike(DOM_RULE), F.upper(dom_f))
    dow_rule = F.when(quartz & dow_n.rlike(DOW_RULE), dow_n)
    dow_q = expand_field(F.when(dow_rule.isNotNull(), "*").otherwise(dow_n), 1, 7)
    dow_u = F.array_sort(F.array_distinct(F.transform(
        expand_field(_names_to_numbers(dow_f, DAY_NAMES, 0), 0, 7), lambda x: x % 7 + 1)))
    return F.struct(
        expand_field(sec, 0, 59).alias("secs"),
        expand_field(part(1, 0), 0, 59).alias("mins"),
        expand_field(part(2, 1), 0, 23).alias("hours"),
        expand_field(F.when(dom_rule.isNotNull(), "*").otherwise(dom_f), 1, 31).alias("doms"),
        dom_rule.alias("dom_rule"), dow_rule.alias("dow_rule"),
        months.alias("months"),
        expand_field(F.when(n == 7, F.get(parts, F.lit(6))).otherwise("*"), 1970, LAST_YEAR).alias("years"),
        F.when(unix, dow_u).otherwise(dow_q).alias("dows"),
        dom_f.isin("*", "?").alias("dom_any"),
        dow_f.isin("*", "?").alias("dow_any"))


def _dom_rule_matches(rule: Column, d: Column) -> Column:
    """Whether a day is the one that L, L-n, LW or nW names in its month."""
    last = F.dayofmonth(F.last_day(d))
    number = F.regexp_extract(rule, r"(\d+)", 1).try_cast("int")
    day = F.when(rule.isin("L", "LW"), last).when(rule.startswith("L"), last - number).otherwise(number)
    weekday = F.dayofweek(F.date_add(F.trunc(d, "MM"), day - 1))
    nearest = (F.when(weekday == 7, F.when(day == 1, 3).otherwise(day - 1))
               .when(weekday == 1, F.when(day == last, day - 2).otherwise(day + 1)).otherwise(day))
    return (day <= last) & (F.dayofmonth(d) == F.when(rule.endswith("W"), nearest).otherwise(day))


def _dow_rule_matches(rule: Column, d: Column) -> Column:
    """Whether a day is the weekday that nL or n#k names in its month."""
    day, last = F.dayofmonth(d), F.dayofmonth(F.last_day(d))
    return (F.dayofweek(d) == F.substring(rule, 1, 1).cast("int")) & F.when(
        rule.endswith("L"), day > last - 7).otherwise(F.ceil(day / 7) == F.substring(rule, 3, 1).try_cast("int"))


def _day_matches(spec: Column, d: Column) -> Column:
    dom_ok = F.when(spec["dom_rule"].isNotNull(), _dom_rule_matches(spec["dom_rule"], d)).otherwise(
        F.array_contains(spec["doms"], F.dayofmonth(d)))
    dow_ok = F.when(spec["dow_rule"].isNotNull(), _dow_rule_matches(spec["dow_rule"], d)).otherwise(
        F.array_contains(spec["dows"], F.dayofweek(d)))
    day_ok = (F.when(spec["dom_any"] & spec["dow_any"], F.lit(True))
              .when(spec["dom_any"], dow_ok)
              .when(spec["dow_any"], dom_ok)
              .otherwise(dom_ok | dow_ok))
    return (F.array_contains(spec["months"], F.month(d)) & F.array_contains(spec["years"], F.year(d))
            & day_ok)


def _next_days(spec: Column, first: Column, months: int) -> Column:
    """The days on which a schedule fires in its next ``months`` months that have one, from
    ``first`` on.  Months are searched to the end of the last year an expression can name."""
    def fires(m):
        has_day = ~spec["dow_any"] | spec["dom_any"] | (F.array_min(spec["doms"]) <= F.dayofmonth(F.last_day(m)))
        return F.array_contains(spec["months"], F.month(m)) & F.array_contains(spec["years"], F.year(m)) & has_day

    ahead = F.sequence(F.trunc(first, "MM"), F.make_date(F.lit(LAST_YEAR), F.lit(12), F.lit(1)),
                       F.expr("interval 1 month"))
    # Not every month has a fifth Friday or a 31st: look at all of them.
    ruled = F.coalesce(spec["dom_rule"], spec["dow_rule"]).isNotNull()
    days = F.flatten(F.transform(F.slice(F.filter(ahead, fires), 1, F.when(ruled, F.size(ahead)).otherwise(months)),
                                 lambda m: F.sequence(m, F.last_day(m))))
    return F.filter(days, lambda d: (d >= first) & _day_matches(spec, d))


def _times_of_days(spec: Column, days: Column) -> Column:
    """All wall-clock fire times on the given days, in order."""
    def on_day(d):
        def at_hour(h):
            def at_minute(m):
                return F.transform(spec["secs"], lambda s: F.make_timestamp(
                    F.year(d), F.month(d), F.dayofmonth(d), h, m, s.cast("decimal(8,6)")))
            return F.flatten(F.transform(spec["mins"], at_minute))
        return F.flatten(F.transform(spec["hours"], at_hour))
    return F.flatten(F.transform(days, on_day))


def _zone() -> Column:
    return F.when(present("timezone"), F.col("timezone")).otherwise(F.lit("UTC"))


def scheduled_jobs(jobs: DataFrame) -> DataFrame:
    """Live, unpaused jobs with a cron or periodic trigger."""
    live = live_jobs(jobs)
    return live.where(F.col("trigger_type").isin("CRON", "PERIODIC")
                      & ~F.coalesce(F.col("paused"), F.lit(False))).select(
        "job_id", "trigger_type", "change_time",
        F.col("trigger.schedule.quartz_cron_expression").alias("cron"),
        F.col("trigger.schedule.timezone_id").alias("timezone"),
        F.col("trigger.periodic.interval").alias("periodic_interval"),
        F.col("trigger.periodic.units").alias("periodic_units"))


def _period_seconds() -> Column:
    unit = F.upper(F.col("periodic_units"))
    secs = F.lit(None).cast("bigint")
    for name, s in UNIT_SECONDS.items():
        secs = F.when(unit == name, F.lit(s)).otherwise(secs)
    return F.when(F.col("periodic_interval") > 0, F.col("periodic_interval") * secs)


def next_scheduled_runs(jobs: DataFrame, as_of: Column, count: int = 5) -> DataFrame:
    """The next ``count`` fire times after ``as_of`` of every scheduled,
    unpaused live job: job_id, trigger_type, fire_rank, fire_time (UTC),
    timezone, schedule text."""
    sched = scheduled_jobs(jobs)
    k = int(count)

    cron = sched.where((F.col("trigger_type") == "CRON") & present("cron"))
    spec = parse_cron(F.col("cron"))
    local_now = F.from_utc_timestamp(as_of, _zone())
    day0 = F.to_date(local_now)
    days = _next_days(F.col("spec"), day0, k + 1)
    local = F.slice(F.filter(_times_of_days(F.col("spec"), F.slice(days, 1, k + 1)),
                             lambda t: t > local_now), 1, k)
    cron_fires = (cron.withColumn("spec", spec)
                  .where(F.col("spec.secs").isNotNull() & F.col("spec.mins").isNotNull()
                         & F.col("spec.hours").isNotNull() & F.col("spec.doms").isNotNull()
                         & F.col("spec.months").isNotNull() & F.col("spec.dows").isNotNull())
                  .select("job_id", "trigger_type", "timezone",
                          F.col("cron").alias("schedule"),
                          F.posexplode(local).alias("pos", "local_time"))
                  .select("job_id", "trigger_type", (F.col("pos") + 1).alias("fire_rank"),
                          F.to_utc_timestamp("local_time", _zone()).alias("fire_time"),
                          "timezone", "schedule"))

    per = sched.where(F.col("trigger_type") == "PERIODIC").withColumn("period", _period_seconds())
    elapsed = F.unix_seconds(as_of) - F.unix_seconds(F.col("change_time"))
    first = F.when(elapsed < 0, F.lit(1)).otherwise(F.floor(elapsed / F.col("period")) + 1)
    per_fires = (per.where(F.col("period").isNotNull())
                 .select("job_id", "trigger_type", "timezone", "change_time", "period",
                         F.concat_ws(" ", F.col("periodic_interval").cast("string"),
                                     F.col("periodic_units")).alias("schedule"),
                         first.alias("first"), F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
                         .alias("i"))
                 .select("job_id", "trigger_type", (F.col("i") + 1).alias("fire_rank"),
                         F.timestamp_seconds(F.unix_seconds("change_time")
                                             + (F.col("first") + F.col("i")) * F.col("period"))
                         .alias("fire_time"),
                         "timezone", "schedule"))
    return cron_fires.unionByName(per_fires).withColumn("fire_rank",
                                                        F.col("fire_rank").cast("int"))


def schedule_versions(jobs: DataFrame) -> DataFrame:
    """Each undeleted, unpaused job version with a cron or periodic trigger,
    with the interval [valid_from, valid_to) until the job's next version."""
    w = Window.partitionBy("job_id").orderBy("change_time")
    one = latest_per_key(jobs, ["job_id", "change_time"], JOB_VERSION_ORDER[1:],
                         ["delete_time", "trigger_type", "paused", "trigger"])
    versions = one.select("job_id", "change_time", "delete_time", "trigger_type", "paused",
                          F.col("trigger.schedule.quartz_cron_expression").alias("cron"),
                          F.col("trigger.schedule.timezone_id").alias("timezone"),
                          F.col("trigger.periodic.interval").alias("periodic_interval"),
                          F.col("trigger.periodic.units").alias("periodic_units"))
    nxt = versions.withColumn("valid_to", F.lead("change_time").over(w))
    return nxt.where(F.col("delete_time").isNull()
                     & F.col("trigger_type").isin("CRON", "PERIODIC")
                     & ~F.coalesce(F.col("paused"), F.lit(False))).withColumnRenamed(
        "change_time", "valid_from")


def fire_times_between(jobs: DataFrame, span_start: Column, span_end: Column) -> DataFrame:
    """Every scheduled fire time in [span_start, span_end): job_id,
    fire_time (UTC), trigger_type, schedule text, timezone."""
    v = schedule_versions(jobs)
    lo = F.greatest(F.col("valid_from"), span_start)
    hi = F.least(F.coalesce(F.col("valid_to"), span_end), span_end)
    v = v.select("*", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") < F.col("hi"))

    # A version can fire thousands of times: deal the versions out before that.  The shuffle also keeps
    # Spark from merging the steps, which would parse the expression again for every day and minute.
    tasks = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cron = (v.where((F.col("trigger_type") == "CRON") & present("cron"))
            .withColumn("spec", parse_cron(F.col("cron"))).repartition(tasks, "job_id", "valid_from"))
    local_lo = F.from_utc_timestamp("lo", _zone())
    local_hi = F.from_utc_timestamp("hi", _zone())
    days = F.filter(F.sequence(F.to_date(local_lo), F.to_date(local_hi)),
                    lambda d: _day_matches(F.col("spec"), d))
    cron_fires = (cron.select("*", F.explode(days).alias("day"))
                  .select("job_id", "trigger_type", "timezone", "lo", "hi", F.col("cron").alias("schedule"),
                          F.explode(_times_of_days(F.col("spec"), F.array("day"))).alias("local_time"))
                  .select("job_id", "trigger_type", "timezone", "schedule", "lo", "hi",
                          F.to_utc_timestamp("local_time", _zone()).alias("fire_time"))
                  .where((F.col("fire_time") >= F.col("lo")) & (F.col("fire_time") < F.col("hi"))))

    per = v.where(F.col("trigger_type") == "PERIODIC").withColumn("period", _period_seconds())
    start_k = F.ceil((F.unix_seconds("lo") - F.unix_seconds("valid_from")) / F.col("period"))
    end_k = F.ceil((F.unix_seconds("hi") - F.unix_seconds("valid_from")) / F.col("period")) - 1
    per_fires = (per.where(F.col("period").isNotNull())
                 .select("job_id", "trigger_type", "timezone", "valid_from", "period",
                         F.concat_ws(" ", F.col("periodic_interval").cast("string"),
                                     F.col("periodic_units")).alias("schedule"),
                         F.explode(F.when(start_k <= end_k, F.sequence(start_k, end_k))
                                   .otherwise(F.array().cast("array<bigint>"))).alias("k"))
                 .select("job_id", "trigger_type", "timezone", "schedule",
                         F.timestamp_seconds(F.unix_seconds("valid_from")
                                             + F.col("k") * F.col("period")).alias("fire_time")))
    cols = ["job_id", "fire_time", "trigger_type", "schedule", "timezone"]
    return cron_fires.select(*cols).unionByName(per_fires.select(*cols))


def missed_schedule_runs(jobs: DataFrame, runs: DataFrame, span_start: Column,
                         span_end: Column, early_minutes: int = 5,
                         late_minutes: int = 30) -> DataFrame:
    """Scheduled fire times in the span with no run of the job starting
    between ``early_minutes`` before and ``late_minutes`` after them.

    Fire times and run starts meet by job and clock hour: a run counts in every hour that can hold a
    fire time it answers.  So a busy job is dealt out by time, and fire times, of which there are far more than
    schedules, are made and moved once.  The join is merged, since the planner judges fire times by the size of
    the job table and could broadcast them through the driver.
    """
    fires = fire_times_between(jobs, span_start, span_end).withColumn("hour", F.floor(F.unix_seconds("fire_time") / 3600))
    # Rows as stored, not made distinct, so that Spark can split a busy job in the semi-join.
    scheduled = jobs.where(F.col("trigger").isNotNull()).select("job_id")
    early, late = (F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(m))) for m in (early_minutes, late_minutes))
    near = runs.where(F.col("period_start_time") <= span_end + late)
    starts = (near.join(scheduled, "job_id", "left_semi").groupBy("job_id", "run_id")
              .agg(F.min("period_start_time").alias("run_start")).where(F.col("run_start") >= span_start - early))
    hours = F.sequence(F.floor(F.unix_seconds(F.col("run_start") - late) / 3600),
                       F.floor(F.unix_seconds(F.col("run_start") + early) / 3600))
    answered = (starts.select("job_id", "run_start", F.explode(hours).alias("hour")).groupBy("job_id", "hour")
                .agg(F.collect_set("run_start").alias("starts")))
    served = F.exists("starts", lambda t: (t >= F.col("fire_time") - early) & (t <= F.col("fire_time") + late))
    return (fires.join(answered.hint("merge"), ["job_id", "hour"], "left")
            .where(~F.coalesce(served, F.lit(False))).drop("hour", "starts"))
