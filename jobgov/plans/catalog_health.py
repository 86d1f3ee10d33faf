"""Governance checks over job definitions and the run timeline.

Questions a platform team asks across all jobs: which names are ambiguous,
which jobs were renamed, who owns how many jobs, which scheduled jobs are
paused or silent, which runs belong to no job, which jobs keep failing.

Everything is an aggregation or an equi-join; per-job reductions use partial
aggregation so a job with a third of all timeline rows never lands in one
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov import config
from jobgov.functions import failed, first_non_empty, is_failure, present
from jobgov.operators.spread import spread_join
from jobgov.plans import lookups
from jobgov.plans.versions import RUN_ORDER, current_jobs, latest_runs, live_jobs


def _creator() -> Column:
    return first_non_empty("creator_user_name", "run_as_user_name", "creator_id",
                           default="Unknown")


# -- names and owners --------------------------------------------------------

def shared_job_names(jobs: DataFrame) -> DataFrame:
    """Current names carried by more than one job, with the sorted job ids."""
    return (current_jobs(jobs).where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("match_count"),
                 F.array_sort(F.collect_set("job_id")).alias("job_ids"))
            .where(F.col("match_count") >= 2))


def former_job_names(jobs: DataFrame) -> DataFrame:
    """Old names of each job, its current name, and the job an exact lookup
    of the old name finds today (null when none)."""
    cur = current_jobs(jobs).select("job_id", F.col("name").alias("current_name"))
    old = jobs.where(F.col("name").isNotNull()).select(
        "job_id", F.col("name").alias("former_name")).distinct()
    renamed = (old.join(cur, "job_id")
               .where(~F.col("former_name").eqNullSafe(F.col("current_name"))))
    index = lookups.job_ids_by_name(jobs).select(
        F.col("name").alias("former_name"), F.col("job_id").alias("resolves_to"))
    return renamed.join(index, "former_name", "left").select(
        "job_id", "former_name", "current_name", "resolves_to")


def creator_job_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per creator, in total and still live."""
    return (current_jobs(jobs)
            .groupBy(_creator().alias("creator"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count(F.when(F.col("delete_time").isNull(), F.lit(1))).alias("live_jobs")))


# -- schedules ----------------------------------------------------------------

def _schedule_fields() -> list[Column]:
    return [F.col("trigger.schedule.quartz_cron_expression").alias("cron"),
            F.col("trigger.schedule.timezone_id").alias("timezone"),
            F.col("trigger.periodic.interval").alias("periodic_interval"),
            F.col("trigger.periodic.units").alias("periodic_units")]


def paused_scheduled_jobs(jobs: DataFrame) -> DataFrame:
    """Live jobs with a trigger configured that are paused."""
    return (live_jobs(jobs)
            .where(present("trigger_type") & F.coalesce(F.col("paused"), F.lit(False)))
            .select("job_id", "trigger_type", *_schedule_fields()))


def last_starts(runs: DataFrame) -> DataFrame:
    """Greatest period_start_time per job."""
    return runs.groupBy("job_id").agg(F.max("period_start_time").alias("last_start"))


def stale_scheduled_jobs(jobs: DataFrame, runs: DataFrame, as_of=None,
                         days: int = config.STALE_DAYS) -> DataFrame:
    """Scheduled, unpaused live jobs with no run start in the ``days`` before
    ``as_of`` (or none at all)."""
    cutoff = lookups.as_of_column(as_of) - F.make_dt_interval(F.lit(int(days)))
    sched = (live_jobs(jobs)
             .where(present("trigger_type") & ~F.coalesce(F.col("paused"), F.lit(False)))
             .select("job_id", "trigger_type"))
    return (sched.join(last_starts(runs), "job_id", "left")
            .where(F.col("last_start").isNull() | (F.col("last_start") < cutoff))
            .select("job_id", "trigger_type", "last_start"))


# -- jobs versus runs ---------------------------------------------------------

def jobs_without_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Live jobs with no timeline row at all."""
    live = current_jobs(jobs).where(F.col("delete_time").isNull()).select("job_id", "name")
    return live.join(runs.select("job_id").distinct(), "job_id", "left_anti")


def orphan_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Timeline job ids that no job definition carries, with their activity."""
    activity = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("timeline_rows"), F.countDistinct("run_id").alias("distinct_runs"),
        F.min("period_start_time").alias("first_start"), F.max("period_start_time").alias("last_start"))
    return activity.join(jobs.select("job_id").distinct(), "job_id", "left_anti")


def deleted_jobs_with_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Jobs whose current version is a deletion but which started runs after it."""
    deleted = current_jobs(jobs).where(F.col("delete_time").isNotNull()).select(
        "job_id", "delete_time")
    r = runs.select("job_id", "period_start_time")
    return (spread_join(r, deleted, ["job_id"])
            .where(F.col("period_start_time") > F.col("delete_time"))
            .groupBy("job_id", "delete_time")
            .agg(F.count(F.lit(1)).alias("rows_after_delete"),
                 F.max("period_start_time").alias("last_start_after")))


def job_overview(jobs: DataFrame, runs: DataFrame, tasks: DataFrame,
                 lineage: DataFrame) -> DataFrame:
    """One line per job: name, creator, deletion, latest state and start,
    schedule mode, task count and lineage edge count."""
    cur = current_jobs(jobs).select(
        "job_id", "name", _creator().alias("creator"),
        F.col("delete_time").isNotNull().alias("is_deleted"))
    status = latest_runs(runs.select("job_id", *RUN_ORDER)).select(
        "job_id", F.col("result_state").alias("latest_state"),
        F.col("period_start_time").alias("latest_start"))
    manual = lookups.job_schedules(jobs).select("job_id", "is_manual")
    task_counts = lookups.current_tasks(tasks).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("task_count"))
    edge_counts = lookups.job_lineage(lineage, ordered=False).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("lineage_edges"))
    return (cur.join(status, "job_id", "left").join(manual, "job_id", "left")
            .join(task_counts, "job_id", "left").join(edge_counts, "job_id", "left")
            .select("job_id", "name", "creator", "is_deleted", "latest_state", "latest_start",
                    "is_manual",
                    F.coalesce("task_count", F.lit(0).cast("bigint")).alias("task_count"),
                    F.coalesce("lineage_edges", F.lit(0).cast("bigint")).alias("lineage_edges")))


# -- run outcomes and failure patterns ----------------------------------------

def run_outcomes(runs: DataFrame) -> DataFrame:
    """One row per run: span, number of timeline rows and final outcome."""
    outcome = F.max(F.when(F.col("result_state").isNotNull(), F.struct(
        "period_start_time", "period_end_time", "result_state", "termination_code",
        "run_duration_seconds")))
    agg = runs.groupBy("job_id", "run_id").agg(
        F.min("period_start_time").alias("first_start"),
        F.max("period_end_time").alias("last_end"),
        F.count(F.lit(1)).alias("periods"),
        outcome.alias("o"))
    return agg.select("job_id", "run_id", "first_start", "last_end", "periods",
                      F.col("o.result_state").alias("final_state"),
                      F.col("o.termination_code").alias("termination_code"),
                      F.col("o.run_duration_seconds").alias("run_duration_seconds"))


def incomplete_latest_runs(runs: DataFrame) -> DataFrame:
    """Jobs whose newest timeline row has no result state yet."""
    return (latest_runs(runs).where(F.col("result_state").isNull())
            .select("job_id", "run_id", "period_start_time", "period_end_time"))


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in RUN_ORDER])


def consecutive_failures(runs: DataFrame) -> DataFrame:
    """Length of the current streak of failed rows among each job's newest
    completed timeline rows, for jobs whose newest completed row failed.

    No window: the newest non-failure row per job (a partial aggregate) is
    the barrier, and the streak is the failure rows ordered above it.
    """
    done = runs.where(F.col("result_state").isNotNull())
    barrier = (done.where(~is_failure("result_state"))
               .groupBy("job_id").agg(F.max(_order_struct()).alias("barrier")))
    failed_rows = done.where(failed("result_state")).select(
        "job_id", "period_start_time", _order_struct().alias("o"))
    streak = (spread_join(failed_rows, barrier, ["job_id"], "left")
              .where(F.col("barrier").isNull() | (F.col("o") > F.col("barrier"))))
    return streak.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("failure_streak"),
        F.max("period_start_time").alias("latest_failure_start"))


def daily_run_states(runs: DataFrame) -> DataFrame:
    """Timeline rows and distinct jobs per UTC start date and stored state."""
    return (runs.groupBy(F.to_date("period_start_time").alias("run_date"), "result_state")
            .agg(F.count(F.lit(1)).alias("timeline_rows"),
                 F.countDistinct("job_id").alias("jobs")))


def failures_by_termination_code(runs: DataFrame, hours: int = config.LOOKBACK_HOURS,
                                 as_of=None) -> DataFrame:
    """Failed rows of the lookback per state and termination code."""
    return (lookups.failed_rows(runs, hours, as_of)
            .groupBy("result_state", "termination_code")
            .agg(F.count(F.lit(1)).alias("failure_rows"),
                 F.countDistinct("job_id").alias("jobs")))


def job_failure_rates(runs: DataFrame) -> DataFrame:
    """Completed timeline rows per job and the share that failed."""
    return (runs.where(F.col("result_state").isNotNull())
            .groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("completed_rows"),
                 F.count(F.when(is_failure("result_state"), F.lit(1))).alias("failure_rows"))
            .withColumn("failure_rate", F.col("failure_rows") / F.col("completed_rows")))


def failures_with_creators(runs: DataFrame, jobs: DataFrame,
                           hours: int = config.LOOKBACK_HOURS, as_of=None) -> DataFrame:
    """Recent failures with the job's creator, for notifying owners."""
    creators = lookups.job_creators(jobs)
    return (lookups.recent_failures(runs, jobs, hours, as_of, ordered=False)
            .transform(lambda rows: spread_join(rows, creators, ["job_id"], "left"))
            .select("job_id", "job_label", "result_state", "period_start_time",
                    "termination_code", "creator"))


# -- approximate summaries ----------------------------------------------------

def approx_distinct_runs(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Timeline rows and an estimate of distinct runs per job (HyperLogLog++)."""
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("timeline_rows"),
        F.approx_count_distinct("run_id", rsd).alias("distinct_runs"))


def approx_duration_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of completed durations per job."""
    sample = runs.where(F.col("result_state").isNotNull()
                        & F.col("run_duration_seconds").isNotNull())
    pct = F.percentile_approx("run_duration_seconds", [0.5, 0.95], accuracy)
    return (sample.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("rows"), pct.alias("p"))
            .select("job_id", "rows", F.col("p")[0].cast("bigint").alias("p50"),
                    F.col("p")[1].cast("bigint").alias("p95")))


def approx_top_failing_jobs(runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` jobs with the most failed rows.

    Counting is exact and cheap (a partial aggregate per job); the top-k is a
    bounded ordered take, so only k rows per partition reach the driver.
    """
    counts = (runs.where(failed("result_state")).groupBy("job_id")
              .agg(F.count(F.lit(1)).alias("failure_rows")))
    return counts.orderBy(F.col("failure_rows").desc(), F.col("job_id")).limit(int(k))


def owner_failure_digest(runs: DataFrame, jobs: DataFrame,
                         hours: int = config.LOOKBACK_HOURS, as_of=None) -> DataFrame:
    """Recent failures rolled up per job owner, one notification per owner:
    creator, failing jobs, failed rows, the failing job ids (sorted) and the
    newest failure.  Jobs unknown to the job table roll up under 'Unknown'."""
    rows = failures_with_creators(runs, jobs, hours, as_of)
    return (rows.groupBy(F.coalesce("creator", F.lit("Unknown")).alias("creator"))
            .agg(F.countDistinct("job_id").alias("failing_jobs"),
                 F.count(F.lit(1)).alias("failure_rows"),
                 F.array_sort(F.collect_set("job_id")).alias("job_ids"),
                 F.max("period_start_time").alias("latest_failure")))
