"""Current versions of the change-logged tables and the newest-run order.

The job and task tables are change logs: every edit appends a version.  The
*current* version of a job is its newest row, deletion versions included;
the *live* version skips deletion rows first, so when the newest version is a
deletion the previous live version shows.  Both rules are used: name and
creator lookups resolve deleted jobs, schedules and tasks do not show them.

Ties on the timestamp are broken by the remaining columns, each descending
with nulls lowest, so every query picks the same row whatever the input
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgov.functions import joined_keys
from jobgov.operators.latest import latest_per_key

# Order of job versions: change time, then the other scalar columns in table
# order; the trigger struct last so that even full ties pick one row.
JOB_VERSION_ORDER = ("change_time", "name", "creator_user_name", "run_as_user_name",
                     "creator_id", "delete_time", "trigger_type", "paused", "trigger")

# Order of timeline rows, newest first.
RUN_ORDER = ("period_start_time", "run_id", "period_end_time", "result_state",
             "trigger_type", "run_duration_seconds", "termination_code")

JOB_COLUMNS = ("name", "creator_user_name", "run_as_user_name", "creator_id",
               "change_time", "delete_time", "trigger_type", "paused", "trigger")


def task_version_order():
    """Order of task versions: change time, joined dependency text, list length."""
    deps = F.col("depends_on_keys")
    return [F.col("change_time"),
            joined_keys(deps).alias("deps_text"),
            F.coalesce(F.size(deps), F.lit(-1)).alias("deps_len"),
            deps]


def current_jobs(jobs: DataFrame) -> DataFrame:
    """One row per job_id: its newest version, deletions included."""
    return latest_per_key(jobs, ["job_id"], JOB_VERSION_ORDER, list(JOB_COLUMNS))


def live_jobs(jobs: DataFrame) -> DataFrame:
    """One row per job with an undeleted version: its newest undeleted one."""
    return current_jobs(jobs.where(F.col("delete_time").isNull()))


def live_tasks(tasks: DataFrame) -> DataFrame:
    """One row per (job_id, task_key): the newest undeleted version."""
    return latest_per_key(tasks.where(F.col("delete_time").isNull()),
                          ["job_id", "task_key"], task_version_order(),
                          ["depends_on_keys", "change_time"])


def latest_runs(runs: DataFrame, completed_only: bool = False) -> DataFrame:
    """One row per job_id: its newest timeline row (optionally among rows
    that carry a result state)."""
    if completed_only:
        runs = runs.where(F.col("result_state").isNotNull())
    cols = [c for c in runs.columns if c != "job_id"]
    return latest_per_key(runs, ["job_id"], RUN_ORDER, cols)
