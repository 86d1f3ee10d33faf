"""Text reports over the lookup results.

Each report is built on the executors from column expressions.  Multi-line
reports gather ``(order key, line)`` pairs per job, sort the array and join
it, so the text never depends on partitioning or arrival order.  Values print
the way an operator reads them: null as ``None``, booleans as True/False and
timestamps in UTC with a fraction only when it is not zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.functions import bool_text, present, py_text, ts_text
from jobgov.plans import lookups

NL = "\n"

# Wording of the answers when a lookup finds nothing, per lookup.
NO_JOB_NAME = "No job found with name '{}'"
NOT_FOUND = {
    "job_creator": "No job found with ID '{}'",
    "job_schedule": "No job found with ID '{}'",
    "job_status": "No runs found for job ID '{}'",
    "run_history": "No run history found for job ID '{}'",
    "sla_check": "No completed runs found for job ID '{}'",
    "job_tasks": "No tasks found for job ID '{}'",
    "table_lineage": "No lineage found for job ID '{}'",
}
NO_FAILURES = "No failed jobs in the last {} hours ✅"


def _lines(order: Sequence[Column], line: Column) -> Column:
    """Aggregate: the group's lines sorted by ``order`` and joined by newlines."""
    pairs = F.array_sort(F.collect_list(F.struct(*order, line.alias("line"))))
    return F.array_join(F.transform(pairs, lambda p: p["line"]), NL)


def creator_report(creators: DataFrame) -> DataFrame:
    """'Job <id> was created by: <creator>' per job_creators row."""
    return creators.select("job_id", F.concat(
        F.lit("Job "), py_text("job_id"), F.lit(" was created by: "), py_text("creator"))
        .alias("report"))


def status_report(status: DataFrame) -> DataFrame:
    """Six-line status text per latest_run_status row."""
    return status.select("job_id", F.concat(
        F.lit("Job "), py_text("job_id"), F.lit(" latest run:" + NL),
        F.lit("  Status:   "), py_text("result_state"), F.lit(NL),
        F.lit("  Trigger:  "), py_text("trigger_type"), F.lit(NL),
        F.lit("  Started:  "), ts_text("period_start_time"), F.lit(NL),
        F.lit("  Ended:    "), ts_text("period_end_time"), F.lit(NL),
        F.lit("  Duration: "), py_text("duration_seconds"), F.lit("s")).alias("report"))


def history_line() -> Column:
    return F.concat(
        F.lit("  Run "), F.col("run_rank").cast("string"), F.lit(": "), py_text("result_state"),
        F.lit(" | Started: "), ts_text("period_start_time"),
        F.lit(" | Duration: "), py_text("duration_seconds"),
        F.lit("s | Termination: "), py_text("termination_code"))


def history_heading(n: Column) -> Column:
    return F.concat(F.lit("Last "), n, F.lit(" runs for job "), py_text("job_id"), F.lit(":"))


def history_report(history: DataFrame, n: int = 5, keys: Sequence[str] = ("job_id",),
                   n_col: str | None = None) -> DataFrame:
    """Run-history text per job: header with the requested n, then one line
    per ranked row.  With ``n_col`` (one of ``keys``) the header takes n
    from that column, so one job can have a report per requested depth."""
    n_text = F.col(n_col).cast("string") if n_col else F.lit(str(int(n)))
    keys = list(keys)
    grouped = history.groupBy(*keys).agg(
        _lines([F.col("run_rank")], history_line()).alias("body"))
    return grouped.select(*keys, F.concat(history_heading(n_text), F.lit(NL + NL), F.col("body")).alias("report"))


def failure_block() -> Column:
    return F.concat(
        F.lit("  Job:    "), py_text("job_label"), F.lit(NL),
        F.lit("  State:  "), py_text("result_state"), F.lit(NL),
        F.lit("  At:     "), ts_text("period_start_time"), F.lit(NL),
        F.lit("  Reason: "), py_text("termination_code"), F.lit(NL))


def failure_order() -> list[Column]:
    """recent_failures order as an ascending sort key."""
    return [F.negative(F.unix_micros("period_start_time")),
            *[F.col(c) for c in lookups.FAILURE_ORDER[1:]]]


def failure_heading(hours: Column) -> Column:
    return F.concat(F.lit("Failed jobs in last "), hours.cast("string"), F.lit(" hours:"))


def failure_report_text(hours: Column, body: Column) -> Column:
    """Report text given the lookback and the joined blocks (null when none)."""
    return F.when(body.isNull() | (body == F.lit("")),
                  F.concat(F.lit("No failed jobs in the last "), hours.cast("string"),
                           F.lit(" hours ✅"))
                  ).otherwise(F.concat(failure_heading(hours), F.lit(NL + NL), body))


def failure_report(failures: DataFrame, hours: int = 24) -> DataFrame:
    """Exactly one row: every failure of the lookback as a block, or the
    all-good message when there is none."""
    # A global aggregate yields one row even over no input.
    body = failures.agg(_lines(failure_order(), failure_block()).alias("body"))
    h = F.lit(int(hours))
    return body.select(h.cast("int").alias("hours"),
                       failure_report_text(h, F.col("body")).alias("report"))


def sla_report(sla: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Five-line SLA verdict text per sla_check row."""
    return sla.select("job_id", *keep, F.concat(
        F.lit("SLA Check for job "), py_text("job_id"), F.lit(":" + NL),
        F.lit("  Expected:  <= "), py_text("expected_seconds"), F.lit("s" + NL),
        F.lit("  Actual:    "), py_text("duration_seconds"), F.lit("s" + NL),
        F.lit("  Status:    "), py_text("result_state"), F.lit(NL),
        F.lit("  SLA:       "),
        F.when(F.col("compliant"), F.lit("✅ COMPLIANT")).otherwise(F.lit("❌ BREACHED")))
        .alias("report"))


def tasks_heading() -> Column:
    return F.concat(F.lit("Tasks for job "), py_text("job_id"), F.lit(":"))


def task_line() -> Column:
    return F.concat(F.lit("  Task: "), py_text("task_key"), F.lit(" | Depends on: "), F.col("depends_on"))


def tasks_report(tasks: DataFrame) -> DataFrame:
    """Task list text per job, tasks ordered by key."""
    return tasks.groupBy("job_id").agg(_lines([F.col("task_key")], task_line()).alias("body")).select(
        "job_id", F.concat(tasks_heading(), F.lit(NL + NL), F.col("body")).alias("report"))


def schedule_report(schedules: DataFrame) -> DataFrame:
    """Manual notice, or trigger type and pause flag with the cron and
    periodic lines that apply."""
    cron_lines = F.when(present("cron"), F.concat(
        F.lit(NL + "  Cron:         "), F.col("cron"),
        F.lit(NL + "  Timezone:     "), py_text("timezone"))).otherwise(F.lit(""))
    every = F.when(F.coalesce(F.col("periodic_interval"), F.lit(0)) != 0, F.concat(
        F.lit(NL + "  Every: "), py_text("periodic_interval"), F.lit(" "),
        py_text("periodic_units"))).otherwise(F.lit(""))
    text = F.when(F.col("is_manual"), F.concat(
        F.lit("Job "), py_text("job_id"), F.lit(" has no schedule (manual trigger only)"))
    ).otherwise(F.concat(
        F.lit("Schedule for job "), py_text("job_id"), F.lit(":" + NL),
        F.lit("  Trigger type: "), py_text("trigger_type"), F.lit(NL),
        F.lit("  Paused:       "), bool_text("paused"), cron_lines, every))
    return schedules.select("job_id", text.alias("report"))


def lineage_line() -> Column:
    def name(c):
        return F.when(present(c), F.col(c)).otherwise(F.lit("N/A"))
    return F.concat(
        F.lit("  Source: "), name("source_table"), F.lit(" → Target: "), name("target_table"),
        F.lit(" | By: "), py_text("created_by"),
        F.lit(" | Date: "), F.coalesce(F.date_format("event_date", "yyyy-MM-dd"), F.lit("None")))


def lineage_order() -> list[Column]:
    return [F.negative(F.unix_date("event_date")),
            *[F.col(c) for c in lookups.LINEAGE_ORDER[1:]]]


def lineage_heading() -> Column:
    return F.concat(F.lit("Table lineage for job "), py_text("job_id"), F.lit(":"))


def lineage_report(lineage_rows: DataFrame) -> DataFrame:
    """Lineage text per job, newest day first."""
    return lineage_rows.groupBy("job_id").agg(
        _lines(lineage_order(), lineage_line()).alias("body")).select(
        "job_id", F.concat(lineage_heading(), F.lit(NL + NL), F.col("body")).alias("report"))


def job_overview_report(overview: DataFrame) -> DataFrame:
    """One line per job_overview row."""
    fields = (("Job ", py_text("job_id")), (": ", py_text("name")), (" | Creator: ", py_text("creator")),
              (" | Deleted: ", bool_text("is_deleted")), (" | Status: ", py_text("latest_state")),
              (" | Started: ", ts_text("latest_start")), (" | Manual: ", bool_text("is_manual")),
              (" | Tasks: ", py_text("task_count")), (" | Lineage: ", py_text("lineage_edges")))
    return overview.select("job_id", F.concat(
        *[part for name, value in fields for part in (F.lit(name), value)]).alias("report"))
