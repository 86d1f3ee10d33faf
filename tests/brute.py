"""Plain-Python answers computed one request at a time, for small tables.

Independent of the library: each lookup scans Python lists the obvious way.
Used to check the Spark jobs on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

from tests import report_texts

FAIL = ("ERROR", "FAILED", "TIMEDOUT")
OPS = ("job_id", "job_creator", "job_status", "run_history", "failed_jobs", "sla_check",
       "job_tasks", "job_schedule", "table_lineage")


def _py(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return [_py(x) for x in v]
    if isinstance(v, dict):
        return {k: _py(x) for k, x in v.items()}
    return v


def load(base: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{base}/{name}.parquet").to_pylist()
    return [{k: _py(v) for k, v in r.items()} for r in rows]


def k(v):
    """Sort key: None lowest."""
    return (0,) if v is None else (1, v)


JOB_ORDER = ("change_time", "name", "creator_user_name", "run_as_user_name", "creator_id",
             "delete_time", "trigger_type", "paused")
RUN_ORDER = ("period_start_time", "run_id", "period_end_time", "result_state", "trigger_type",
             "run_duration_seconds", "termination_code")


def newest(rows, order):
    return max(rows, key=lambda r: tuple(k(r[c]) for c in order)) if rows else None


def by_newest(rows, order):
    return sorted(rows, key=lambda r: tuple(k(r[c]) for c in order), reverse=True)


class World:
    def __init__(self, base: str):
        self.jobs = load(base, "jobs")
        self.runs = load(base, "job_run_timeline")
        self.tasks = load(base, "job_tasks")
        self.lineage = load(base, "table_lineage")
        self.jobs_by_id: dict[str, list] = {}
        for r in self.jobs:
            self.jobs_by_id.setdefault(r["job_id"], []).append(r)
        self.runs_by_id: dict[str, list] = {}
        for r in self.runs:
            self.runs_by_id.setdefault(r["job_id"], []).append(r)
        self.current = {j: newest(rs, JOB_ORDER) for j, rs in self.jobs_by_id.items()}
        self.names: dict[str, list] = {}
        for j, r in self.current.items():
            if r["name"] is not None:
                self.names.setdefault(r["name"], []).append(j)

    # -- lookups returning a report or None --------------------------------
    def resolve(self, name):
        ids = self.names.get(name)
        return min(ids) if ids else None

    def creator(self, job_id):
        row = self.current.get(job_id)
        names = [row[c] for c in ("creator_user_name", "run_as_user_name", "creator_id") if row[c]] if row else []
        return report_texts.single("job_creator", row, creator=[*names, "Unknown"][0])

    def status(self, job_id):
        return report_texts.single("job_status", newest(self.runs_by_id.get(job_id), RUN_ORDER))

    def history(self, job_id, n):
        newest_first = by_newest(self.runs_by_id.get(job_id, []), RUN_ORDER)
        entries = [{**row, "rank": rank, "seconds": row["run_duration_seconds"] or 0}
                   for rank, row in zip(range(1, n + 1), newest_first)]
        return report_texts.listing("run_history", entries, n=n, job_id=job_id)

    def failures(self, hours, as_of):
        cutoff = as_of - dt.timedelta(hours=hours)
        out = []
        for r in self.runs:
            if r["result_state"] in FAIL and r["period_start_time"] >= cutoff:
                cur = self.current.get(r["job_id"])
                label = (cur["name"] if cur else None) or r["job_id"]
                out.append((r["job_id"], label, r["result_state"], r["period_start_time"],
                            r["termination_code"]))
        # newest first, then the other columns ascending with nulls first
        out.sort(key=lambda t: (k(t[0]), k(t[1]), k(t[2]), k(t[4])))
        out.sort(key=lambda t: t[3], reverse=True)
        return out

    def failure_report(self, hours, as_of):
        names = ("job_id", "label", "state", "at", "code")
        return report_texts.listing("failed_jobs", [dict(zip(names, row)) for row in self.failures(hours, as_of)],
                                    hours=hours)

    def sla(self, job_id, limit):
        completed = [row for row in self.runs_by_id.get(job_id, ()) if row["result_state"] is not None]
        row = newest(completed, RUN_ORDER)
        late = row is not None and (row["run_duration_seconds"] or 0) > limit
        return report_texts.single("sla_check", row, limit=limit, verdict="❌ BREACHED" if late else "✅ COMPLIANT")

    def current_tasks(self, job_id):
        live: dict[str, list] = {}
        for r in self.tasks:
            if r["job_id"] == job_id and r["delete_time"] is None:
                live.setdefault(r["task_key"], []).append(r)
        out = {}
        for key, rs in live.items():
            def order(r):
                deps = r["depends_on_keys"]
                joined = ", ".join(x for x in deps if x is not None) if deps is not None else ""
                return (r["change_time"], joined, -1 if deps is None else len(deps))
            out[key] = max(rs, key=order)
        return out

    def tasks_report(self, job_id):
        entries = [{"key": key, "needs": ", ".join(filter(lambda d: d is not None, row["depends_on_keys"] or ())) or "none"}
                   for key, row in sorted(self.current_tasks(job_id).items())]
        return report_texts.listing("job_tasks", entries, job_id=job_id)

    def schedule(self, job_id):
        row = newest([v for v in self.jobs_by_id.get(job_id, ()) if v["delete_time"] is None], JOB_ORDER)
        if row is None:
            return None
        settings = {"schedule": {}, "periodic": {}} | {k: v for k, v in (row["trigger"] or {}).items() if v}
        return report_texts.schedule({
            **row, "cron": settings["schedule"].get("quartz_cron_expression"),
            "timezone": settings["schedule"].get("timezone_id"),
            "interval": settings["periodic"].get("interval"), "units": settings["periodic"].get("units")})

    def lineage_rows(self, job_id=None):
        seen = set()
        for r in self.lineage:
            meta = r["entity_metadata"] or {}
            info = meta.get("job_info") or {}
            jid = info.get("job_id")
            if r["entity_type"] == "JOB" and jid is not None and (job_id is None or jid == job_id):
                seen.add((jid, r["source_table_full_name"], r["target_table_full_name"],
                          r["created_by"], r["event_date"]))
        rows = sorted(seen, key=lambda t: (k(t[0]), k(t[1]), k(t[2]), k(t[3])))
        rows.sort(key=lambda t: t[4], reverse=True)
        return rows

    def lineage_report(self, job_id):
        entries = [{"source": source or "N/A", "target": target or "N/A", "user": user, "day": day}
                   for _, source, target, user, day in self.lineage_rows(job_id)]
        return report_texts.listing("table_lineage", entries, job_id=job_id)

    # -- requests -----------------------------------------------------------
    def answer(self, requests: list[dict], as_of: dt.datetime):
        """(request_id, thread_id, op, job_id, status, answer) per request."""
        out = []
        context: dict[str, str] = {}
        for q in sorted(requests, key=lambda r: r["request_id"]):
            thread = q["thread_id"] if q["thread_id"] is not None else "default"
            op, jid, name = q["op"], q["job_id"], q["job_name"]
            n = 5 if q["n"] is None else q["n"]
            hours = 24 if q["hours"] is None else q["hours"]
            limit = q["expected_seconds"]
            resolved = self.resolve(name) if name is not None else None
            own = jid if jid is not None else resolved
            ctx = context.get(thread)
            if own is not None:
                context[thread] = own
            by_name = jid is None and name is not None
            if op == "job_id":
                ref = resolved
            elif op == "failed_jobs":
                ref = None
            else:
                ref = jid if jid is not None else (resolved if by_name else ctx)
            err = None
            if op not in OPS:
                err = "unknown_op"
            elif op == "job_id" and name is None:
                err = "missing_name"
            elif op not in ("job_id", "failed_jobs") and jid is None and name is None \
                    and ctx is None:
                err = "missing_job"
            elif op == "sla_check" and limit is None:
                err = "missing_limit"
            elif op == "run_history" and n < 0:
                err = "negative_n"
            if err:
                out.append((q["request_id"], thread, op, ref, "error", err))
                continue
            if (op == "job_id" or (by_name and op != "failed_jobs")) and resolved is None:
                out.append((q["request_id"], thread, op, ref, "not_found",
                            f"No job found with name '{name}'"))
                continue
            if op == "job_id":
                rep, miss = ref, None
            elif op == "job_creator":
                rep, miss = self.creator(ref), f"No job found with ID '{ref}'"
            elif op == "job_status":
                rep, miss = self.status(ref), f"No runs found for job ID '{ref}'"
            elif op == "run_history":
                rep, miss = self.history(ref, n), f"No run history found for job ID '{ref}'"
            elif op == "failed_jobs":
                rep = self.failure_report(hours, as_of)
                miss = f"No failed jobs in the last {hours} hours ✅"
            elif op == "sla_check":
                rep, miss = self.sla(ref, limit), f"No completed runs found for job ID '{ref}'"
            elif op == "job_tasks":
                rep, miss = self.tasks_report(ref), f"No tasks found for job ID '{ref}'"
            elif op == "job_schedule":
                rep, miss = self.schedule(ref), f"No job found with ID '{ref}'"
            else:
                rep, miss = self.lineage_report(ref), f"No lineage found for job ID '{ref}'"
            if rep is None:
                out.append((q["request_id"], thread, op, ref, "not_found", miss))
            else:
                out.append((q["request_id"], thread, op, ref, "ok", rep))
        return out


# -- question routing -------------------------------------------------------

ROUTES = [
    ("job_id", r"\bjob id of\b"),
    ("job_creator", r"\b(who created|creator)\b"),
    ("sla_check", r"\bsla\b"),
    ("failed_jobs", r"\b(failed|failing|erroring)\b"),
    ("run_history", r"\b(history|last \d+ runs)\b"),
    ("job_tasks", r"\b(tasks?|dependencies)\b"),
    ("job_schedule", r"\b(schedule|trigger|cron)\b"),
    ("table_lineage", r"\b(lineage|tables?)\b"),
    ("job_status", r"\bstatus\b"),
]


def route(question: str | None):
    """(op, job_id, job_name, n, hours, expected_seconds) for one question."""
    if question is None:
        return (None,) * 6
    flags = re.IGNORECASE | re.ASCII
    stripped = re.sub(r"'[^']*'", " ", question)
    op = next((o for o, p in ROUTES if re.search(p, stripped, flags)), None)

    def grab(*patterns):
        for p in patterns:
            m = re.search(p, question, flags)
            if m:
                return m.group(1)
        return None

    def num(v, bits):
        if v is None:
            return None
        x = int(v)
        return x if x < 2 ** (bits - 1) else None

    return (op, grab(r"\bjob (\d+)\b"), grab(r"'([^']+)'", r"\bjob id of (.+?)\??$"),
            num(grab(r"\blast (\d+) runs\b"), 32), num(grab(r"\b(\d+) hours?\b"), 32),
            num(grab(r"\b(\d+) seconds?\b"), 64))
