"""Answering a whole table of structured governance requests.

A request names a lookup (``op``) and a job by id, by name or not at all
(then the job its thread talked about last is meant), plus the parameters of
its lookup.  The stages, each a DataFrame transformation:

1. defaults -- thread 'default', n = 5, hours = 24 where null;
2. name resolution -- a left join to the current-name index;
3. thread context -- the last job reference earlier in the same thread, a
   running ``last(..., ignorenulls)`` window per thread;
4. validation -- an error code per request, so bad requests become error
   answers and the batch goes on;
5. answering -- the lookups run once over the jobs the batch asks about and
   their reports are joined back by (op, job, parameter).

The number of Spark jobs does not depend on the number of requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobgov import config
from jobgov.functions import py_text
from jobgov.plans import lookups, reports
from jobgov.plans.versions import RUN_ORDER, latest_runs
from jobgov.operators import graph
from jobgov.operators.ranges import join_up_to
from jobgov.operators.running import day_number, last_before, running_total
from jobgov.operators.spread import spread_join
from jobgov.session import checkpoint_dir, stored
from jobgov.sources.tables import GovernanceTables

# Lookup names a request may ask for.
OPS = ("job_id", "job_creator", "job_status", "run_history", "failed_jobs", "sla_check",
       "job_tasks", "job_schedule", "table_lineage")

DEFAULT_THREAD = "default"

# Error codes, in the order they are tested, with their answer text.
ERRORS = {
    "unknown_op": "Cannot answer: unknown lookup '{op}'",
    "missing_name": "Cannot answer: the job_id lookup needs a job name",
    "missing_job": "Cannot answer: no job given and none earlier in the conversation",
    "missing_limit": "Cannot answer: the SLA check needs expected_seconds",
    "negative_n": "Cannot answer: the number of runs must not be negative",
}


def fill_request_defaults(requests: DataFrame) -> DataFrame:
    """Default thread and lookup parameters; every other value unchanged."""
    extra = [c for c in ("part_number", "context_job_id") if c in requests.columns]
    return requests.select(
        "request_id",
        F.coalesce(F.col("thread_id"), F.lit(DEFAULT_THREAD)).alias("thread_id"),
        "op", "job_id", "job_name",
        F.coalesce(F.col("n"), F.lit(config.HISTORY_DEPTH)).cast("int").alias("n"),
        F.coalesce(F.col("hours"), F.lit(config.LOOKBACK_HOURS)).cast("int").alias("hours"),
        "expected_seconds", *extra)


def _with_resolution(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Adds resolved_job_id and match_count (null when no name is given)."""
    names = lookups.job_ids_by_name(jobs).select(
        F.col("name").alias("__name"), F.col("job_id").alias("resolved_job_id"),
        "match_count")
    return (requests.join(names, requests["job_name"] == names["__name"], "left")
            .drop("__name"))


def resolve_job_names(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job id each named request resolves to by current name (null if none)."""
    named = requests.where(F.col("job_name").isNotNull()).select("request_id", "job_name")
    return _with_resolution(named, jobs).select(
        "request_id", "job_name", "resolved_job_id",
        F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count"))


def _own_reference() -> Column:
    return F.coalesce(F.col("job_id"), F.col("resolved_job_id"))


# Request ids are cut into at most this many ranges for the thread-context scan.
CONTEXT_SEGMENTS = 256


def _segment_bounds(requests: DataFrame, history: DataFrame | None) -> list[int]:
    """Request ids splitting the request table(s) into about CONTEXT_SEGMENTS
    equal ranges; read before any join, so only the ids are scanned."""
    ids = requests.select("request_id")
    if history is not None:
        ids = ids.unionByName(history.select("request_id"))
    probs = [i / CONTEXT_SEGMENTS for i in range(1, CONTEXT_SEGMENTS)]
    return sorted({int(b) for b in ids.approxQuantile("request_id", probs, 0.001)})


def _segment(bounds: list[int]) -> Column:
    """The range of a request id, counted from 0."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("request_id")))


def _with_context(resolved: DataFrame, bounds: list[int]) -> DataFrame:
    """Adds own_ref and context_job_id; expects thread_id already defaulted.

    Requests that already carry ``context_job_id`` (computed by a stream
    that keeps thread context as state) keep it.
    """
    if "context_job_id" in resolved.columns:
        return resolved.withColumn("own_ref", _own_reference())
    order = [c for c in ("request_id", "part_number") if c in resolved.columns]
    marked = resolved.withColumns({"own_ref": _own_reference(), "segment": _segment(bounds)})
    return last_before(marked, ["thread_id"], "segment", order, "own_ref", "context_job_id").drop("segment")


def thread_context(requests: DataFrame, jobs: DataFrame,
                   history: DataFrame | None = None) -> DataFrame:
    """For each request, the last job referenced earlier in its thread
    (including requests of earlier batches given as ``history``)."""
    def slim(df):
        return df.select(
            "request_id", F.coalesce("thread_id", F.lit(DEFAULT_THREAD)).alias("thread_id"),
            "job_id", "job_name")
    marked = _with_history(slim(requests), None if history is None else slim(history))
    ctx = (_with_context(_with_resolution(marked, jobs), _segment_bounds(requests, history))
           .where(~F.col("__earlier")))
    return ctx.select("request_id", F.col("thread_id").alias("thread"), "context_job_id")


def _error_code() -> Column:
    op = F.col("op")
    valid_op = F.coalesce(op.isin(*OPS), F.lit(False))
    return (F.when(~valid_op, F.lit("unknown_op"))
            .when((op == "job_id") & F.col("job_name").isNull(), F.lit("missing_name"))
            .when(~op.isin("job_id", "failed_jobs") & F.col("job_id").isNull()
                  & F.col("job_name").isNull() & F.col("context_job_id").isNull(),
                  F.lit("missing_job"))
            .when((op == "sla_check") & F.col("expected_seconds").isNull(), F.lit("missing_limit"))
            .when((op == "run_history") & (F.coalesce("n", F.lit(config.HISTORY_DEPTH)) < 0),
                  F.lit("negative_n")))


def _with_history(requests: DataFrame, history: DataFrame | None) -> DataFrame:
    """Requests of earlier batches, marked, ahead of this batch's, so that
    thread context carries over; the caller drops them after the window."""
    now = requests.withColumn("__earlier", F.lit(False))
    if history is None:
        return now
    cols = [c for c in now.columns if c != "__earlier"]
    return now.unionByName(history.select(*cols).withColumn("__earlier", F.lit(True)))


def prepare_requests(requests: DataFrame, jobs: DataFrame,
                     history: DataFrame | None = None) -> DataFrame:
    """Defaults, resolution, context, validation and the job reference of
    every request, one row each.

    ``history`` holds requests answered in earlier batches (same columns,
    smaller request ids); they set thread context and are then dropped.
    """
    earlier = None if history is None else fill_request_defaults(history)
    marked = _with_history(fill_request_defaults(requests), earlier)
    bounds = [] if "context_job_id" in requests.columns else _segment_bounds(requests, history)
    base = _with_context(_with_resolution(marked, jobs), bounds)
    base = base.where(~F.col("__earlier")).drop("__earlier")
    op = F.col("op")
    by_name = F.col("job_id").isNull() & F.col("job_name").isNotNull()
    job_ref = (F.when(op == "job_id", F.col("resolved_job_id"))
               .when(op == "failed_jobs", F.lit(None).cast("string"))
               .otherwise(F.coalesce("job_id", "resolved_job_id",
                                     F.when(~by_name, F.col("context_job_id")))))
    name_missing = ((op == "job_id") | (by_name & ~op.isin("failed_jobs"))) \
        & F.col("job_name").isNotNull() & F.col("resolved_job_id").isNull()
    return base.select("*", _error_code().alias("error"), job_ref.alias("job_ref"),
                       F.coalesce(name_missing, F.lit(False)).alias("name_missing"))


def validate_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Error code of every request, null when it can be answered."""
    return prepare_requests(requests, jobs).select("request_id", "error")


def _error_text() -> Column:
    branches = None
    for code, text in ERRORS.items():
        parts = text.split("{op}")
        msg = (F.concat(F.lit(parts[0]), py_text("op"), F.lit(parts[1]))
               if len(parts) == 2 else F.lit(text))
        cond = F.col("error") == F.lit(code)
        branches = F.when(cond, msg) if branches is None else branches.when(cond, msg)
    return branches


def _not_found_text() -> Column:
    x = py_text("job_ref")
    name_msg = F.concat(F.lit("No job found with name '"), py_text("job_name"), F.lit("'"))
    out = F.when(F.col("name_missing"), name_msg)
    for op, text in reports.NOT_FOUND.items():
        before, after = text.split("{}")
        out = out.when(F.col("op") == op, F.concat(F.lit(before), x, F.lit(after)))
    out = out.when(F.col("op") == "failed_jobs", F.concat(
        F.lit("No failed jobs in the last "), F.col("hours").cast("string"), F.lit(" hours ✅")))
    return out


def _keyed(df: DataFrame, op: str, param: Column | None = None) -> DataFrame:
    """Report rows keyed by (op, job key, parameter key) for the final join."""
    return df.select(F.lit(op).alias("a_op"),
                     F.coalesce(F.col("job_id"), F.lit("")).alias("a_job"),
                     (param if param is not None else F.lit(0)).cast("bigint").alias("a_param"),
                     F.col("report").alias("a_report"))


def _asked(valid: DataFrame, op: str, *params: str) -> DataFrame:
    """The jobs (and parameters) that the batch asks one lookup about, one row per request.

    Rows of jobs are semi-joined with this as it is: Spark splits a busy job in such a join
    only if both sides are shuffled for the join alone, not for a ``distinct`` before it.
    """
    return (valid.where((F.col("op") == op) & F.col("job_ref").isNotNull())
            .select(F.col("job_ref").alias("job_id"), *params))


def _history_rows(valid: DataFrame, runs: DataFrame) -> DataFrame:
    """The timeline rows of every requested history, ranked from the newest.

    Rows are counted per job and day first; only the days that hold a job's
    newest n rows are then ranked, each day apart, so neither a busy job nor a
    deep request puts a whole job into one task.
    """
    asked = _asked(valid, "run_history", "n").where("n > 0")
    wanted = asked.distinct()
    deepest = wanted.groupBy("job_id").agg(F.max("n").alias("deepest"))
    src = runs.join(asked, "job_id", "left_semi").withColumn("day", -day_number("period_start_time"))
    days = src.groupBy("job_id", "day").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("job_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    needed = (days.withColumn("newer", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .join(deepest, "job_id").where("newer < deepest").select("job_id", "day", "newer"))
    newest = Window.partitionBy("job_id", "day").orderBy(*[F.col(c).desc_nulls_last() for c in RUN_ORDER])
    ranked = (src.join(needed, ["job_id", "day"])
              .withColumn("run_rank", F.col("newer") + F.row_number().over(newest)))
    return (ranked.join(wanted, "job_id").where(F.col("run_rank") <= F.col("n"))
            .select("job_id", "n", "run_rank", "run_id", "result_state", "trigger_type", "period_start_time",
                    F.coalesce("run_duration_seconds", F.lit(0).cast("bigint")).alias("duration_seconds"),
                    "termination_code"))


def _sla_answers(valid: DataFrame, runs: DataFrame) -> DataFrame:
    asked = _asked(valid, "sla_check", "expected_seconds")
    wanted = asked.distinct()
    latest = latest_runs(runs.join(asked, "job_id", "left_semi"), completed_only=True)
    dur = F.coalesce("run_duration_seconds", F.lit(0).cast("bigint"))
    checked = latest.join(wanted, "job_id").select(
        "job_id", "expected_seconds", dur.alias("duration_seconds"), "result_state",
        "period_start_time", (dur <= F.col("expected_seconds")).alias("compliant"))
    rep = reports.sla_report(checked, keep=("expected_seconds",))
    return _keyed(rep, "sla_check", F.col("expected_seconds"))


def _failure_rows(valid: DataFrame, tables: GovernanceTables, as_of: Column) -> DataFrame:
    """The failures of every distinct lookback (``hours``) of the batch.

    A failure belongs to the report of lookback h when it started within h
    hours of ``as_of``, i.e. when its age in whole hours (rounded up) is at
    most h.  Every joined row is a line of the report it lands in.
    """
    hours = valid.where(F.col("op") == "failed_jobs").select("hours").distinct()
    max_h = hours.agg(F.max("hours")).first()[0] or 0
    # Loosest cutoff of the batch, as a literal so it reaches the Parquet scan.
    failures = lookups.recent_failures(tables.runs, tables.jobs, hours=int(max_h), as_of=as_of,
                                       ordered=False)
    return join_up_to(failures.withColumn("age", lookups.age_in_hours(as_of)), "age", hours, "hours")


def _short_reports(valid: DataFrame, tables: GovernanceTables) -> list[DataFrame]:
    """Reports of a few lines, each lookup reading only the jobs it is asked about."""
    def of(df, op):
        return df.join(_asked(valid, op), "job_id", "left_semi")

    return [
        _keyed(reports.creator_report(lookups.job_creators(of(tables.jobs, "job_creator"))), "job_creator"),
        _keyed(reports.status_report(lookups.latest_run_status(of(tables.runs, "job_status"))), "job_status"),
        _keyed(reports.schedule_report(lookups.job_schedules(of(tables.jobs, "job_schedule"))), "job_schedule"),
        _sla_answers(valid, tables.runs),
    ]


def _listings(valid: DataFrame, tables: GovernanceTables, as_of: Column) -> dict[str, DataFrame]:
    """The rows of reports that have an entry per row, by lookup."""
    return {
        "run_history": _history_rows(valid, tables.runs),
        "failed_jobs": _failure_rows(valid, tables, as_of),
        "job_tasks": lookups.current_tasks(tables.tasks.join(_asked(valid, "job_tasks"), "job_id", "left_semi")),
        "table_lineage": lookups.job_lineage(tables.lineage, ordered=False)
                                .join(_asked(valid, "table_lineage"), "job_id", "left_semi"),
    }


def _prepared(requests: DataFrame, tables: GovernanceTables, history: DataFrame | None, as_of):
    """The prepared requests, those that can be looked up, and the reference
    time.  Every lookup uses the first, so it is written once to the shared
    checkpoint folder."""
    checkpoint_dir(requests.sparkSession)
    prepared = prepare_requests(requests, tables.jobs, history).checkpoint()
    return (prepared, prepared.where(F.col("error").isNull() & ~F.col("name_missing")),
            lookups.as_of_column(as_of))


REPORT_KEYS = ["a_op", "a_job", "a_param"]


def _asking(prepared: DataFrame) -> DataFrame:
    """Requests with the keys of the report they ask for."""
    op = F.col("op")
    param = (F.when(op == "run_history", F.col("n").cast("bigint"))
             .when(op == "sla_check", F.col("expected_seconds"))
             .when(op == "failed_jobs", F.col("hours").cast("bigint"))
             .otherwise(F.lit(0).cast("bigint")))
    return prepared.select("*", op.alias("a_op"), F.coalesce("job_ref", F.lit("")).alias("a_job"), param.alias("a_param"))


def _outcome(report: Column, error: Column) -> tuple[Column, Column]:
    """Status and text of a request, given its report (null for none)."""
    op = F.col("op")
    found = report.isNotNull() | ((op == "job_id") & F.col("job_ref").isNotNull())
    missing = F.col("name_missing") | ~found
    status = (F.when(F.col("error").isNotNull(), F.lit("error"))
              .when(missing, F.lit("not_found")).otherwise(F.lit("ok")))
    text = (F.when(F.col("error").isNotNull(), error).when(missing, _not_found_text())
            .when(op == "job_id", F.col("job_ref")).otherwise(report))
    return status, text


def answer_requests(requests: DataFrame, tables: GovernanceTables, as_of=None,
                    history: DataFrame | None = None) -> DataFrame:
    """One answer per request: request_id, thread_id, op, job_id, status, answer.

    ``status`` is 'ok', 'not_found' or 'error'; ``answer`` holds the report,
    the not-found message or the error text.  ``history`` (requests of
    earlier batches) only supplies thread context.  Lookbacks end at ``as_of``,
    by default the present.  A ``part_number`` that numbers the parts of one request is kept.
    """
    return with_reports(*look_up(requests, tables, as_of, history))


def look_up(requests: DataFrame, tables: GovernanceTables, as_of=None,
            history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What :func:`answer_requests` answers from: the prepared requests, and each report that any of them
    asks for, once.  :func:`with_reports` puts them together."""
    prepared, valid, instant = _prepared(requests, tables, history, as_of)
    rows = _listings(valid, tables, instant)
    failures = rows["failed_jobs"].groupBy("hours").agg(
        reports._lines(reports.failure_order(), reports.failure_block()).alias("body"))
    return prepared, _union([
        *_short_reports(valid, tables),
        _keyed(reports.history_report(rows["run_history"], keys=("job_id", "n"), n_col="n"), "run_history", F.col("n")),
        _keyed(failures.select(F.lit(None).cast("string").alias("job_id"), "hours", reports.failure_report_text(
            F.col("hours"), F.col("body")).alias("report")), "failed_jobs", F.col("hours")),
        _keyed(reports.tasks_report(rows["job_tasks"]), "job_tasks"),
        _keyed(reports.lineage_report(rows["table_lineage"]), "table_lineage"),
    ])


def with_reports(prepared: DataFrame, found: DataFrame, keys: Sequence[str] = (), parts: int = 0) -> DataFrame:
    """The answers of requests prepared and looked up by :func:`look_up`; ``keys`` name columns
    that tell several such lookups apart.  With ``parts``, reports are dealt to that many tasks."""
    status, text = _outcome(F.col("a_report"), _error_text())
    part = [c for c in ("part_number",) if c in prepared.columns]
    asking, on = _asking(prepared), [*keys, *REPORT_KEYS]
    if parts:
        asking, found = (side.repartition(parts, *on) for side in (asking, found))
    return asking.join(found.hint("merge") if parts else found, on, "left").select(
        "request_id", *part, "thread_id", "op", F.col("job_ref").alias("job_id"),
        status.alias("status"), text.alias("answer"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _numbered(entries: DataFrame, op: str, param: Column, heading: Column, segment: Column, order,
              text: Column) -> DataFrame:
    """A listing's report as lines: its heading, an empty line, then every
    entry's lines in ``order``.  Lines are counted segment by segment, so a
    long report is never gathered in one task."""
    job = F.coalesce("job_id", F.lit("")) if op != "failed_jobs" else F.lit("")
    names = [f"o{i}" for i in range(len(order))]
    texts = entries.select(job.alias("a_job"), param.cast("bigint").alias("a_param"), segment.alias("segment"),
                           *[c.alias(n) for c, n in zip(order, names)],
                           F.split(heading, reports.NL).alias("heading"), F.split(text, reports.NL).alias("lines"))
    keys = ["a_job", "a_param"]
    sized = texts.withColumn("size", F.size("lines"))
    body = (running_total(sized, keys, "segment", names, "size", "before")
            .select(*keys, (F.size("heading") + 1 + F.col("before")).alias("before"), F.posexplode("lines")))
    head = (texts.select(*keys, "heading").distinct()
            .select(*keys, F.lit(0).alias("before"), F.posexplode(F.array_append("heading", F.lit("")))))
    return body.unionByName(head).select(
        F.lit(op).alias("a_op"), *keys, (F.col("before") + F.col("pos") + 1).alias("a_number"), F.col("col").alias("a_report"))


def answer_request_lines(requests: DataFrame, tables: GovernanceTables, as_of=None) -> DataFrame:
    """The answers of :func:`answer_requests` as one row per line: request_id,
    line_number (from 1), line.  A request's lines joined by line feeds are its
    answer, however long; an error has its code as its only line.

    Each report's lines are written once to the shared checkpoint folder.  A line then meets all requests for its
    report, so equal lines follow each other and take little room wherever the result is stored.
    """
    prepared, valid, instant = _prepared(requests, tables, None, as_of)
    rows, none = _listings(valid, tables, instant), F.lit(0)
    minute = -F.floor(F.unix_seconds("period_start_time") / 60)
    short = _union(_short_reports(valid, tables)).select(
        "a_op", "a_job", "a_param", F.posexplode(F.split("a_report", reports.NL))).select(
        "a_op", "a_job", "a_param", (F.col("pos") + 1).cast("bigint").alias("a_number"), F.col("col").alias("a_report"))
    lines = stored(_union([
        short,
        _numbered(rows["run_history"], "run_history", F.col("n"), reports.history_heading(F.col("n").cast("string")),
                  -day_number("period_start_time"), [F.col("run_rank")], reports.history_line()),
        _numbered(rows["failed_jobs"], "failed_jobs", F.col("hours"), reports.failure_heading(F.col("hours")),
                  minute, reports.failure_order(), reports.failure_block()),
        _numbered(rows["job_tasks"], "job_tasks", none, reports.tasks_heading(), F.ascii("task_key"),
                  [F.col("task_key")], reports.task_line()),
        _numbered(rows["table_lineage"], "table_lineage", none, reports.lineage_heading(),
                  -F.unix_date("event_date"), reports.lineage_order(), reports.lineage_line()),
    ]))
    asking = _asking(prepared)
    # A merge join goes through its left side once; a broadcast of the lines would go through them for every request.
    able = F.col("error").isNull() & ~F.col("name_missing")
    found = spread_join(lines.hint("merge"), asking.where(able).select("request_id", *REPORT_KEYS), REPORT_KEYS).select(
        "request_id", F.col("a_number").cast("bigint").alias("line_number"), F.col("a_report").alias("line"))
    reported = lines.where("a_number = 1").select(*REPORT_KEYS, F.lit(True).alias("reported"))
    _, text = _outcome(F.lit(None).cast("string"), F.col("error"))
    others = (asking.join(reported, REPORT_KEYS, "left").where(~able | F.col("reported").isNull())
              .select("request_id", F.posexplode(F.split(text, reports.NL)))
              .select("request_id", (F.col("pos") + 1).cast("bigint").alias("line_number"), F.col("col").alias("line")))
    return found.unionByName(others)


def not_found_report(answers: DataFrame) -> DataFrame:
    """request_id, op and message of every request answered 'not_found'."""
    return (answers.where(F.col("status") == "not_found")
            .select("request_id", "op", F.col("answer").alias("message")))


def answer_questions(questions: DataFrame, tables: GovernanceTables, as_of=None) -> DataFrame:
    """Route each free-text question to one lookup, then answer it exactly
    as the structured request it becomes.  Routed questions are written once to the
    shared checkpoint folder, so that later steps do not route them again."""
    from jobgov.plans.routing import route_questions

    return answer_requests(graph.cut(route_questions(questions)), tables, as_of=as_of)


def answer_compound_questions(questions: DataFrame, tables: GovernanceTables, as_of=None) -> DataFrame:
    """Answer every part of questions that ask several things at once: the
    columns of :func:`answer_requests` and part_number, from 1 in text order.

    A part without a job takes the job of the nearest earlier part of its
    question that names one, else of the nearest later one.
    """
    from jobgov.plans.routing import question_parts, route_questions

    parts = graph.cut(route_questions(question_parts(questions)))
    job = F.when(F.coalesce("job_id", "job_name").isNotNull(), F.struct("job_id", "job_name"))
    whole = Window.partitionBy("request_id").orderBy("part_number")
    before = F.last(job, ignorenulls=True).over(whole.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(job, ignorenulls=True).over(whole.rowsBetween(0, Window.unboundedFollowing))
    named = parts.withColumn("job", F.coalesce(before, after))
    return answer_requests(named.withColumns({"job_id": F.col("job.job_id"), "job_name": F.col("job.job_name")})
                           .drop("job"), tables, as_of=as_of)
