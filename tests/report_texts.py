"""The wording of the text reports, as templates, and how to fill them.

A report is a heading and one entry per row.  None, True and timestamps print as Python
prints them.
"""

HEADINGS = {
    "run_history": "Last {n} runs for job {job_id}:\n",
    "failed_jobs": "Failed jobs in last {hours} hours:\n",
    "job_tasks": "Tasks for job {job_id}:\n",
    "table_lineage": "Table lineage for job {job_id}:\n",
    "job_schedule": "Schedule for job {job_id}:",
}
ENTRIES = {
    "run_history": "  Run {rank}: {result_state} | Started: {period_start_time} | Duration: {seconds}s | Termination: {termination_code}",
    "failed_jobs": "  Job:    {label}\n  State:  {state}\n  At:     {at}\n  Reason: {code}\n",
    "job_tasks": "  Task: {key} | Depends on: {needs}",
    "table_lineage": "  Source: {source} → Target: {target} | By: {user} | Date: {day}",
}
SINGLE = {
    "job_creator": "Job {job_id} was created by: {creator}",
    "job_status": """Job {job_id} latest run:
  Status:   {result_state}
  Trigger:  {trigger_type}
  Started:  {period_start_time}
  Ended:    {period_end_time}
  Duration: {seconds}s""",
    "sla_check": """SLA Check for job {job_id}:
  Expected:  <= {limit}s
  Actual:    {seconds}s
  Status:    {result_state}
  SLA:       {verdict}""",
    "manual": "Job {job_id} has no schedule (manual trigger only)",
}
SCHEDULE_PARTS = (
    (lambda v: True, "  Trigger type: {trigger_type}\n  Paused:       {paused}"),
    (lambda v: v["cron"], "  Cron:         {cron}\n  Timezone:     {timezone}"),
    (lambda v: v["interval"], "  Every: {interval} {units}"),
)


def listing(op, entries, **heading):
    """A heading with one entry per dict, or None without any."""
    body = [ENTRIES[op].format_map(e) for e in entries]
    return "\n".join([HEADINGS[op].format_map(heading), *body]) if body else None


def single(op, row, **more):
    """A report on one run or job, or None if there is none."""
    return None if row is None else SINGLE[op].format_map(
        {**row, "seconds": row.get("run_duration_seconds") or 0, **more})


def schedule(values):
    if values["trigger_type"] in (None, ""):
        return SINGLE["manual"].format_map(values)
    chosen = [part.format_map(values) for wanted, part in SCHEDULE_PARTS if wanted(values)]
    return "\n".join([HEADINGS["job_schedule"].format_map(values), *chosen])
