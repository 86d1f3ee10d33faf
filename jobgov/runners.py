"""Complete jobs: read the governance tables under a base directory and
return one query's result.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds
``jobs.parquet``, ``job_run_timeline.parquet``, ``job_tasks.parquet``,
``table_lineage.parquet`` and, for the request jobs, ``requests.parquet`` or
``questions.parquet``.  Parameters use the library defaults; lookbacks are
measured from the governance snapshot time (:mod:`jobgov.config`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgov import config
from jobgov.plans import (catalog_health, chains, change_audit, close_names, current_state, learning, lineage, lookups,
                          reports, requests, routing, run_patterns, schedules, task_graph)
from jobgov.session import configure
from jobgov.sources import load
from jobgov.sources.tables import GovernanceTables, read_table
from jobgov.streaming import jobs as stream_jobs
from jobgov.streaming.sources import run_folder


def _tables(spark: SparkSession, base_dir: str) -> GovernanceTables:
    configure(spark)
    return GovernanceTables.from_dir(spark, base_dir)


# -- lookups ---------------------------------------------------------------

def job_ids_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.job_ids_by_name(_tables(spark, base_dir).jobs)


def job_creators(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.job_creators(_tables(spark, base_dir).jobs)


def latest_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.latest_run_status(_tables(spark, base_dir).runs)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.run_history(_tables(spark, base_dir).runs, n=config.HISTORY_DEPTH)


def recent_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lookups.recent_failures(t.runs, t.jobs, hours=config.LOOKBACK_HOURS,
                                   as_of=config.snapshot_time(spark))


def sla_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.sla_check(_tables(spark, base_dir).runs, config.SLA_SECONDS)


def current_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.current_tasks(_tables(spark, base_dir).tasks)


def job_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.job_schedules(_tables(spark, base_dir).jobs)


def job_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.job_lineage(_tables(spark, base_dir).lineage)


# -- reports ---------------------------------------------------------------

def creator_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.creator_report(job_creators(spark, base_dir))


def status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_report(latest_run_status(spark, base_dir))


def history_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.history_report(run_history(spark, base_dir), n=config.HISTORY_DEPTH)


def failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    failures = lookups.recent_failures(t.runs, t.jobs, hours=config.LOOKBACK_HOURS,
                                       as_of=config.snapshot_time(spark), ordered=False)
    return reports.failure_report(failures, hours=config.LOOKBACK_HOURS)


def sla_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sla_report(sla_check(spark, base_dir))


def tasks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tasks_report(current_tasks(spark, base_dir))


def schedule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.schedule_report(job_schedules(spark, base_dir))


def lineage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.lineage_report(lookups.job_lineage(t.lineage, ordered=False))


def job_overview_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.job_overview_report(job_overview(spark, base_dir))


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "requests")


def read_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "questions")


# -- request answering -----------------------------------------------------

def fill_request_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.fill_request_defaults(read_requests(spark, base_dir))


def resolve_job_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.resolve_job_names(read_requests(spark, base_dir),
                                      _tables(spark, base_dir).jobs)


def thread_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.thread_context(read_requests(spark, base_dir),
                                   _tables(spark, base_dir).jobs)


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.validate_requests(read_requests(spark, base_dir),
                                      _tables(spark, base_dir).jobs)


def answer_request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.answer_requests(read_requests(spark, base_dir), _tables(spark, base_dir), config.snapshot_time(spark))


def answer_request_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.answer_request_lines(read_requests(spark, base_dir), _tables(spark, base_dir), config.snapshot_time(spark))


def answer_compound_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.answer_compound_questions(read_questions(spark, base_dir), _tables(spark, base_dir), config.snapshot_time(spark))


def answer_chained_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _tables(spark, base_dir)
    return chains.answer_chained_questions(read_table(spark, base_dir, "chained_questions"), tables, config.snapshot_time(spark))


def close_job_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return close_names.close_job_names(read_requests(spark, base_dir), _tables(spark, base_dir).jobs)


def run_of_lineage_event(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lineage.run_of_lineage_event(t.lineage, t.runs)


def writes_outside_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.writes_outside_jobs(_tables(spark, base_dir).lineage)


def failure_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_patterns.failure_incidents(_tables(spark, base_dir).runs)


def duration_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_patterns.duration_shifts(_tables(spark, base_dir).runs)


def job_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_audit.job_change_audit(_tables(spark, base_dir).jobs)


def not_found_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.not_found_report(answer_request_batch(spark, base_dir))


def route_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_questions(read_questions(spark, base_dir))


def answer_question_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.answer_questions(read_questions(spark, base_dir), _tables(spark, base_dir), config.snapshot_time(spark))


# -- governance checks -----------------------------------------------------

def shared_job_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.shared_job_names(_tables(spark, base_dir).jobs)


def former_job_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.former_job_names(_tables(spark, base_dir).jobs)


def creator_job_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.creator_job_counts(_tables(spark, base_dir).jobs)


def paused_scheduled_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.paused_scheduled_jobs(_tables(spark, base_dir).jobs)


def stale_scheduled_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.stale_scheduled_jobs(t.jobs, t.runs, config.snapshot_time(spark))


def jobs_without_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.jobs_without_runs(t.jobs, t.runs)


def orphan_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.orphan_runs(t.runs, t.jobs)


def deleted_jobs_with_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.deleted_jobs_with_runs(t.jobs, t.runs)


def job_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.job_overview(t.jobs, t.runs, t.tasks, t.lineage)


def run_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.run_outcomes(_tables(spark, base_dir).runs)


def failure_streak_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_patterns.failure_streak_history(_tables(spark, base_dir).runs)


def definition_change_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return run_patterns.definition_change_failures(t.jobs, t.runs)


def hourly_run_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_patterns.hourly_run_concurrency(_tables(spark, base_dir).runs)


def incomplete_latest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.incomplete_latest_runs(_tables(spark, base_dir).runs)


def consecutive_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.consecutive_failures(_tables(spark, base_dir).runs)


def daily_run_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.daily_run_states(_tables(spark, base_dir).runs)


def failures_by_termination_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.failures_by_termination_code(
        _tables(spark, base_dir).runs, config.LOOKBACK_HOURS, config.snapshot_time(spark))


def job_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.job_failure_rates(_tables(spark, base_dir).runs)


def failures_with_creators(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.failures_with_creators(t.runs, t.jobs, config.LOOKBACK_HOURS,
                                                 config.snapshot_time(spark))


def approx_distinct_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.approx_distinct_runs(_tables(spark, base_dir).runs)


def approx_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.approx_duration_percentiles(_tables(spark, base_dir).runs)


def approx_top_failing_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_health.approx_top_failing_jobs(_tables(spark, base_dir).runs)


# -- lineage and task views ------------------------------------------------

def table_readers_writers(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.table_readers_writers(_tables(spark, base_dir).lineage)


def multi_writer_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.multi_writer_tables(_tables(spark, base_dir).lineage)


def job_table_handoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.job_table_handoffs(_tables(spark, base_dir).lineage)


def table_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.table_freshness(_tables(spark, base_dir).lineage)


def approx_table_reader_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.approx_table_reader_counts(_tables(spark, base_dir).lineage)


def tables_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lineage.tables_at_risk(t.lineage, t.runs, t.jobs)


def dangling_task_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_graph.dangling_task_dependencies(_tables(spark, base_dir).tasks)


# -- dependency graphs -----------------------------------------------------

def task_upstream_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_graph.task_upstream_closure(_tables(spark, base_dir).tasks)


def task_dependency_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_graph.task_dependency_levels(_tables(spark, base_dir).tasks)


def task_dependency_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_graph.task_dependency_cycles(_tables(spark, base_dir).tasks)


def lineage_downstream_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.lineage_downstream_impact(_tables(spark, base_dir).lineage)


def table_lineage_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.table_lineage_depth(_tables(spark, base_dir).lineage)


def table_data_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.table_data_age(_tables(spark, base_dir).lineage)


def lineage_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.lineage_cycles(_tables(spark, base_dir).lineage)


def job_flow_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.job_flow_components(_tables(spark, base_dir).lineage)


# -- streams, run over everything available --------------------------------

def _run_stream(spark: SparkSession, name: str, start) -> str:
    out = run_folder(spark, name)
    start(out).awaitTermination()
    return out


def failure_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = _run_stream(spark, "failure-alerts", lambda o: stream_jobs.start_failure_alerts(
        spark, base_dir, t.jobs, o))
    return stream_jobs.read_failure_alerts(spark, out)


def overdue_runs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = _run_stream(spark, "overdue-runs", lambda o: stream_jobs.start_overdue_alerts(
        spark, base_dir, t.jobs, o))
    return stream_jobs.read_overdue_alerts(spark, out)


def latest_status_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    out = _run_stream(spark, "latest-status", lambda o: stream_jobs.start_latest_status(
        spark, base_dir, o))
    return stream_jobs.read_latest_status(spark, out)


def sla_verdict_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    out = _run_stream(spark, "sla-verdicts", lambda o: stream_jobs.start_latest_status(
        spark, base_dir, o, completed_only=True))
    return stream_jobs.read_sla_verdicts(spark, out, config.SLA_SECONDS)


def lineage_edge_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    out = _run_stream(spark, "lineage-edges", lambda o: stream_jobs.start_lineage_edges(
        spark, base_dir, o))
    return stream_jobs.read_lineage_edges(spark, out)


def hourly_failure_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    out = _run_stream(spark, "hourly-failures", lambda o: stream_jobs.start_hourly_failure_counts(
        spark, base_dir, o))
    return stream_jobs.read_hourly_failure_counts(spark, out)


def timeline_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    out = _run_stream(spark, "timeline-ingest", lambda o: stream_jobs.start_timeline_ingest(
        spark, base_dir, o))
    return stream_jobs.read_timeline_ingest(spark, out)


def answer_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = _run_stream(spark, "request-answers", lambda o: stream_jobs.start_request_answers(
        spark, base_dir, t, o, as_of=config.snapshot_time(spark)))
    return stream_jobs.read_request_answers(spark, out)


def answer_question_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = _run_stream(spark, "question-answers", lambda o: stream_jobs.start_request_answers(
        spark, base_dir, t, o, questions=True, as_of=config.snapshot_time(spark)))
    return stream_jobs.read_request_answers(spark, out)


# -- loading and current-state tables --------------------------------------

def load_governance_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return load.load_governance_tables(spark, base_dir, run_folder(spark, "governance-tables"))


def current_jobs_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job change log merged as one batch into a fresh current-jobs table."""
    root = run_folder(spark, "current-jobs")
    current_state.merge_jobs_batch(spark, root, _tables(spark, base_dir).jobs)
    return current_state.current_jobs_table(spark, root)


def current_tasks_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task change log merged as one batch into a fresh current-tasks table."""
    root = run_folder(spark, "current-tasks")
    current_state.merge_tasks_batch(spark, root, _tables(spark, base_dir).tasks)
    return current_state.current_tasks_table(spark, root)


# -- learned estimates -----------------------------------------------------

def run_failure_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the last month before the snapshot, learned from earlier rows."""
    t = _tables(spark, base_dir)
    snap = config.snapshot_time(spark)
    start = F.add_months(F.to_date(snap), -1).cast("timestamp")
    return learning.run_failure_risk(t.runs, t.jobs, score_from=start, score_until=snap)


def duration_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.duration_forecast(_tables(spark, base_dir).runs, as_of=config.snapshot_time(spark))


def run_duration_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.run_duration_anomalies(_tables(spark, base_dir).runs)


def learned_question_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    routes, _ = routing.learned_routing(read_questions(spark, base_dir))
    return routes


# -- schedules ---------------------------------------------------------------

def next_scheduled_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return schedules.next_scheduled_runs(t.jobs, config.snapshot_time(spark))


def missed_schedule_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed fire times in the month before the snapshot."""
    t = _tables(spark, base_dir)
    snap = config.snapshot_time(spark)
    start = F.add_months(F.to_date(snap), -1).cast("timestamp")
    return schedules.missed_schedule_runs(t.jobs, t.runs, start, snap)


def owner_failure_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_health.owner_failure_digest(t.runs, t.jobs, config.LOOKBACK_HOURS,
                                               config.snapshot_time(spark))
