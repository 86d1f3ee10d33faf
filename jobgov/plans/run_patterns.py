"""Patterns over time in the run timeline: failure streaks, failure rates
before and after a definition changed, and how many runs go on at once.

A busy job's rows are ordered day by day (:mod:`jobgov.operators.running`), so
no task sees a whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobgov.functions import failed, is_failure
from jobgov.operators.running import day_number, last_before, running_total
from jobgov.operators.spread import spread_join
from jobgov.plans.catalog_health import run_outcomes
from jobgov.plans.versions import RUN_ORDER

HOUR = 3_600_000_000     # microseconds
MINUTE = 60_000_000


def failure_streak_history(runs: DataFrame) -> DataFrame:
    """Every unbroken sequence of failed rows among each job's completed
    timeline rows, numbered from the oldest, with its length, its span and
    the start of the row that ended it (null while it lasts).

    Rows with the same number of successes before them form one streak, and
    the next success ends it.
    """
    done = runs.where(F.col("result_state").isNotNull()).select(
        "job_id", *RUN_ORDER, day_number("period_start_time").alias("day"),
        is_failure("result_state").alias("fails"))
    done = done.withColumn("ends", (~F.col("fails")).cast("int"))
    start = F.col("period_start_time")
    streaks = (running_total(done, ["job_id"], "day", RUN_ORDER, "ends", "streak")
               .groupBy("job_id", "streak")
               .agg(F.count_if("fails").alias("failure_count"),
                    F.min(F.when(F.col("fails"), start)).alias("first_failure_start"),
                    F.max(F.when(F.col("fails"), start)).alias("last_failure_start"),
                    F.min(F.when(~F.col("fails"), start)).alias("recovery_start"))
               .where("failure_count > 0")
               .withColumns({"one": F.lit(1), "day": day_number("first_failure_start")}))
    return running_total(streaks, ["job_id"], "day", ["streak"], "one", "earlier").select(
        "job_id", (F.col("earlier") + 1).alias("streak_number"), "failure_count",
        "first_failure_start", "last_failure_start", "recovery_start")


def failure_incidents(runs: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Failures of all jobs with the same termination code, null included, that follow each other within
    ``gap_minutes``: one row per incident with its span and its distinct runs and jobs.

    Each failure looks back to the one before it, day by day, and begins an incident if that is too long ago.
    """
    order = ["period_start_time", "job_id", "run_id"]
    failures = (runs.where(failed("result_state")).select("termination_code", *order).distinct()
                .withColumns({"series": F.coalesce(F.concat(F.lit("="), "termination_code"), F.lit("")),
                              "day": day_number("period_start_time")}))
    placed = last_before(failures, ["series"], "day", order, "period_start_time", "previous")
    gap = F.unix_micros("period_start_time") - F.unix_micros("previous")
    placed = placed.withColumn("begins", F.coalesce(gap > gap_minutes * MINUTE, F.lit(True)).cast("int"))
    return (running_total(placed, ["series"], "day", order, "begins", "earlier")
            .groupBy("termination_code", (F.col("earlier") + F.col("begins")).alias("incident"))
            .agg(F.min("period_start_time").alias("first_failure"), F.max("period_start_time").alias("last_failure"),
                 F.count_distinct("job_id", "run_id").alias("failed_runs"), F.count_distinct("job_id").alias("failed_jobs"))
            .drop("incident"))


def duration_shifts(runs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Since when each job runs slower or faster: the split of its completed runs into an earlier and a later
    group, of ``min_runs`` or more each, whose durations lie closest to their group's mean (least squares).

    With n runs of total T, and k earlier ones of total t, the squares fall most where (n*t - k*T)^2 / (k*(n - k)) is
    greatest, so running sums judge every split at once.  The
    difference is taken in whole numbers, so long durations that vary little lose no precision.  Equally good
    splits give the earliest; jobs without a split, or with equal means, give no row.
    """
    order = ["first_start", "run_id"]
    done = (run_outcomes(runs).where("final_state is not null and run_duration_seconds is not null")
            .select("job_id", *order, F.col("run_duration_seconds").alias("seconds"),
                    day_number("first_start").alias("day"), F.lit(1).alias("one")))
    totals = done.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("total"))
    before = running_total(done, ["job_id"], "day", order, "one", "k")
    before = running_total(before, ["job_id"], "day", order, "seconds", "sum")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    gain = (exact("n") * exact("sum") - exact("k") * exact("total")).cast("double")
    after = F.col("n") - F.col("k")
    best = F.max(F.struct((gain * gain / (F.col("k") * after.cast("double"))).alias("gain"), (-F.col("k")).alias("earliest"),
                          "first_start", "k", "sum", "n", "total")).alias("s")
    return (spread_join(before, totals, ["job_id"]).where((F.col("k") >= min_runs) & (after >= min_runs))
            .groupBy("job_id").agg(best).where("s.gain > 0")
            .select("job_id", F.col("s.first_start").alias("shift_start"), F.col("s.k").alias("runs_before"),
                    (F.col("s.n") - F.col("s.k")).alias("runs_after"), (F.col("s.sum") / F.col("s.k")).alias("mean_before"),
                    ((F.col("s.total") - F.col("s.sum")) / (F.col("s.n") - F.col("s.k"))).alias("mean_after")))


def definition_change_failures(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Completed and failed runs under each version of a job's definition,
    with the failure rate of the version that had runs before it.

    A run belongs to the newest version that is not younger than its start.
    """
    versions = jobs.select("job_id", F.col("change_time").alias("at")).distinct()
    done = run_outcomes(runs).where(F.col("final_state").isNotNull())
    events = versions.select("job_id", "at", F.lit(0).alias("kind"), F.col("at").alias("version"),
                             F.lit(False).alias("fails")).unionByName(
        done.select("job_id", F.col("first_start").alias("at"), F.lit(1).alias("kind"),
                    F.lit(None).cast("timestamp").alias("version"),
                    is_failure("final_state").alias("fails")))
    placed = last_before(events.withColumn("day", day_number("at")), ["job_id"], "day",
                         ["at", "kind"], "version", "valid_from")
    rates = (placed.where((F.col("kind") == 1) & F.col("valid_from").isNotNull())
             .groupBy("job_id", "valid_from")
             .agg(F.count(F.lit(1)).alias("completed_runs"), F.count_if("fails").alias("failed_runs"))
             .withColumns({"failure_rate": F.col("failed_runs") / F.col("completed_runs"),
                           "day": day_number("valid_from")}))
    backwards = versions.withColumns({"back": -F.unix_micros("at"), "day": -day_number("at")})
    ends = last_before(backwards, ["job_id"], "day", ["back"], "at", "valid_to").select(
        "job_id", F.col("at").alias("valid_from"), "valid_to")
    return (last_before(rates, ["job_id"], "day", ["valid_from"], "failure_rate",
                        "previous_failure_rate")
            .join(ends, ["job_id", "valid_from"])
            .select("job_id", "valid_from", "valid_to", "completed_runs", "failed_runs",
                    "failure_rate", "previous_failure_rate"))


def hourly_run_concurrency(runs: DataFrame) -> DataFrame:
    """Per clock hour (UTC) with a run going: how many runs went on in it, and
    the most at one instant.

    Periods are cut at full hours, overlaps within one run are taken out, and
    starts and ends are added up in time order, minute by minute.
    """
    periods = runs.select("job_id", "run_id", F.unix_micros("period_start_time").alias("s"),
                          F.unix_micros("period_end_time").alias("e")).where("s < e")
    hour = F.col("hour")
    cut = (periods.select("*", F.explode(F.sequence(
        F.floor(F.col("s") / HOUR), F.floor((F.col("e") - 1) / HOUR))).alias("hour"))
        .select("job_id", "run_id", "hour", F.greatest("s", hour * HOUR).alias("s"),
                F.least("e", (hour + 1) * HOUR).alias("e")))
    earlier = (Window.partitionBy("job_id", "run_id", "hour").orderBy("s", "e")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = (cut.withColumn("s", F.greatest("s", F.max("e").over(earlier))).where("s < e"))
    changes = (parts.select("hour", F.explode(F.array(
        F.struct(F.col("s").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("e").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("hour", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
        .withColumn("minute", F.floor(F.col("at") / MINUTE)))
    peaks = (running_total(changes, ["hour"], "minute", ["at"], "change", "going")
             .groupBy("hour").agg(F.max(F.col("going") + F.col("change")).alias("peak_runs")))
    active = (parts.select("hour", "job_id", "run_id").distinct()
              .groupBy("hour").agg(F.count(F.lit(1)).alias("active_runs")))
    return active.join(peaks, "hour").select(
        F.timestamp_micros(hour * HOUR).alias("hour_start"), "active_runs", "peak_runs")
