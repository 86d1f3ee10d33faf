"""The nine governance lookups, each answering for every job at once.

Filtering a result to one job (or one name) gives the single-job answer;
because the key filter sits below no window on the key itself, Catalyst
pushes it down to the Parquet scan when a caller adds it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.functions import failed, first_non_empty, joined_keys, null_as_zero
from jobgov.operators.latest import top_n_per_key
from jobgov.operators.spread import spread_join
from jobgov.plans.versions import RUN_ORDER, current_jobs, latest_runs, live_jobs, live_tasks


def as_of_column(as_of) -> Column:
    """The reference instant of a lookback: a literal, or the current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(as_of)))


def job_ids_by_name(jobs: DataFrame, name: str | None = None) -> DataFrame:
    """Each current job name with the smallest job id carrying it and the
    number of jobs carrying it.  Former names find nothing."""
    cur = current_jobs(jobs).where(F.col("name").isNotNull())
    if name is not None:
        cur = cur.where(F.col("name") == F.lit(name))
    return (cur.groupBy("name")
            .agg(F.min("job_id").alias("job_id"), F.count(F.lit(1)).alias("match_count")))


def job_creators(jobs: DataFrame, job_id: str | None = None) -> DataFrame:
    """Creator of each job from its current version, falling back through
    the run-as user and the creator id, else 'Unknown'."""
    if job_id is not None:
        jobs = jobs.where(F.col("job_id") == F.lit(job_id))
    return current_jobs(jobs).select(
        "job_id",
        first_non_empty("creator_user_name", "run_as_user_name", "creator_id",
                        default="Unknown").alias("creator"))


def latest_run_status(runs: DataFrame, job_id: str | None = None) -> DataFrame:
    """Newest timeline row of every job, completed or not."""
    if job_id is not None:
        runs = runs.where(F.col("job_id") == F.lit(job_id))
    return latest_runs(runs).select(
        "job_id", "run_id", "result_state", "trigger_type", "period_start_time",
        "period_end_time", null_as_zero("run_duration_seconds").alias("duration_seconds"))


def run_history(runs: DataFrame, n: int = 5, job_id: str | None = None) -> DataFrame:
    """The n newest timeline rows of every job, ranked from 1."""
    if job_id is not None:
        runs = runs.where(F.col("job_id") == F.lit(job_id))
    ranked = top_n_per_key(runs, ["job_id"], RUN_ORDER, int(n), rank_col="run_rank")
    return ranked.select(
        "job_id", F.col("run_rank").cast("int").alias("run_rank"), "run_id", "result_state",
        "trigger_type", "period_start_time",
        null_as_zero("run_duration_seconds").alias("duration_seconds"), "termination_code")


def failed_rows(runs: DataFrame, hours: int = 24, as_of=None) -> DataFrame:
    """Failed timeline rows starting at or after ``as_of`` minus ``hours``."""
    cutoff = as_of_column(as_of) - F.make_dt_interval(F.lit(0), F.lit(int(hours)))
    return runs.where(failed("result_state") & (F.col("period_start_time") >= cutoff))


def age_in_hours(as_of: Column) -> Column:
    """How long before ``as_of`` a timeline row started, in whole hours, rounded up."""
    return F.ceil((F.unix_micros(as_of) - F.unix_micros("period_start_time")) / F.lit(3600e6)).cast("bigint")


def job_labels(jobs: DataFrame) -> DataFrame:
    """job_id and its current name when neither null nor empty."""
    return current_jobs(jobs).select("job_id", F.nullif(F.col("name"), F.lit("")).alias("label"))


FAILURE_ORDER = ("period_start_time", "job_id", "job_label", "result_state", "termination_code")


def recent_failures(runs: DataFrame, jobs: DataFrame, hours: int = 24, as_of=None,
                    ordered: bool = True) -> DataFrame:
    """Failed timeline rows in the lookback, labeled by current job name
    (or by id when the job is unknown or unnamed), newest first."""
    rows = failed_rows(runs, hours, as_of).select(
        "job_id", "result_state", "period_start_time", "termination_code")
    out = (spread_join(rows, job_labels(jobs), ["job_id"], "left")
           .select("job_id", F.coalesce("label", "job_id").alias("job_label"),
                   "result_state", "period_start_time", "termination_code"))
    if ordered:
        out = out.orderBy(F.col("period_start_time").desc(),
                          *[F.col(c).asc_nulls_first() for c in FAILURE_ORDER[1:]])
    return out


def sla_check(runs: DataFrame, expected_seconds: int = 900,
              job_id: str | None = None) -> DataFrame:
    """Whether each job's newest completed timeline row stayed within the limit."""
    if job_id is not None:
        runs = runs.where(F.col("job_id") == F.lit(job_id))
    latest = latest_runs(runs, completed_only=True)
    dur = null_as_zero("run_duration_seconds")
    return latest.select(
        "job_id", F.lit(int(expected_seconds)).cast("bigint").alias("expected_seconds"),
        dur.alias("duration_seconds"), "result_state", "period_start_time",
        (dur <= F.lit(int(expected_seconds))).alias("compliant"))


def current_tasks(tasks: DataFrame, job_id: str | None = None) -> DataFrame:
    """Newest undeleted definition of every task, with its dependencies."""
    if job_id is not None:
        tasks = tasks.where(F.col("job_id") == F.lit(job_id))
    text = joined_keys("depends_on_keys")
    return live_tasks(tasks).select(
        "job_id", "task_key", "depends_on_keys",
        F.when(text == F.lit(""), F.lit("none")).otherwise(text).alias("depends_on"))


def job_schedules(jobs: DataFrame, job_id: str | None = None) -> DataFrame:
    """Trigger, pause flag, cron and periodic settings of each live job."""
    if job_id is not None:
        jobs = jobs.where(F.col("job_id") == F.lit(job_id))
    return live_jobs(jobs).select(
        "job_id",
        (F.coalesce(F.col("trigger_type"), F.lit("")) == F.lit("")).alias("is_manual"),
        "trigger_type", "paused",
        F.col("trigger.schedule.quartz_cron_expression").alias("cron"),
        F.col("trigger.schedule.timezone_id").alias("timezone"),
        F.col("trigger.periodic.interval").alias("periodic_interval"),
        F.col("trigger.periodic.units").alias("periodic_units"))


LINEAGE_ORDER = ("event_date", "job_id", "source_table", "target_table", "created_by")


def job_lineage_edges(lineage: DataFrame) -> DataFrame:
    """JOB lineage events carrying a job id, as (job_id, source, target, user, day)."""
    return (lineage
            .where((F.col("entity_type") == F.lit("JOB"))
                   & F.col("entity_metadata.job_info.job_id").isNotNull())
            .select(F.col("entity_metadata.job_info.job_id").alias("job_id"),
                    F.col("source_table_full_name").alias("source_table"),
                    F.col("target_table_full_name").alias("target_table"),
                    "created_by", "event_date"))


def job_lineage(lineage: DataFrame, job_id: str | None = None,
                ordered: bool = True) -> DataFrame:
    """Distinct tables each job read and wrote, by user and day."""
    edges = job_lineage_edges(lineage)
    if job_id is not None:
        edges = edges.where(F.col("job_id") == F.lit(job_id))
    out = edges.distinct()
    if ordered:
        out = out.orderBy(F.col("event_date").desc(),
                          *[F.col(c).asc_nulls_first() for c in LINEAGE_ORDER[1:]])
    return out
