"""Declared schemas of the governance tables and the request tables."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()

JOBS = T.StructType([
    T.StructField("job_id", STR),
    T.StructField("name", STR),
    T.StructField("creator_user_name", STR),
    T.StructField("run_as_user_name", STR),
    T.StructField("creator_id", STR),
    T.StructField("change_time", TS),
    T.StructField("delete_time", TS),
    T.StructField("trigger_type", STR),
    T.StructField("paused", T.BooleanType()),
    T.StructField("trigger", T.StructType([
        T.StructField("schedule", T.StructType([
            T.StructField("quartz_cron_expression", STR),
            T.StructField("timezone_id", STR),
        ])),
        T.StructField("periodic", T.StructType([
            T.StructField("interval", T.IntegerType()),
            T.StructField("units", STR),
        ])),
    ])),
])

JOB_RUN_TIMELINE = T.StructType([
    T.StructField("job_id", STR),
    T.StructField("run_id", STR),
    T.StructField("result_state", STR),
    T.StructField("trigger_type", STR),
    T.StructField("period_start_time", TS),
    T.StructField("period_end_time", TS),
    T.StructField("run_duration_seconds", T.LongType()),
    T.StructField("termination_code", STR),
])

JOB_TASKS = T.StructType([
    T.StructField("job_id", STR),
    T.StructField("task_key", STR),
    T.StructField("depends_on_keys", T.ArrayType(STR)),
    T.StructField("change_time", TS),
    T.StructField("delete_time", TS),
])

TABLE_LINEAGE = T.StructType([
    T.StructField("entity_type", STR),
    T.StructField("entity_metadata", T.StructType([
        T.StructField("job_info", T.StructType([T.StructField("job_id", STR)])),
    ])),
    T.StructField("source_table_full_name", STR),
    T.StructField("target_table_full_name", STR),
    T.StructField("created_by", STR),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_time", TS),
])

QUESTIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("thread_id", STR),
    T.StructField("question", STR),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("thread_id", STR),
    T.StructField("op", STR),
    T.StructField("job_id", STR),
    T.StructField("job_name", STR),
    T.StructField("n", T.IntegerType()),
    T.StructField("hours", T.IntegerType()),
    T.StructField("expected_seconds", T.LongType()),
])

ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("thread_id", STR),
    T.StructField("op", STR),
    T.StructField("job_id", STR),
    T.StructField("status", STR),
    T.StructField("answer", STR),
])

SCHEMAS = {
    "jobs": JOBS,
    "job_run_timeline": JOB_RUN_TIMELINE,
    "job_tasks": JOB_TASKS,
    "table_lineage": TABLE_LINEAGE,
    "questions": QUESTIONS,
    "chained_questions": QUESTIONS,
    "requests": REQUESTS,
}

GOVERNANCE_TABLES = ("jobs", "job_run_timeline", "job_tasks", "table_lineage")

# Identifier columns: an export may store them as numbers; they are read as text.
IDENTIFIERS = {
    "jobs": ("job_id", "creator_id"),
    "job_run_timeline": ("job_id", "run_id"),
    "job_tasks": ("job_id",),
    "table_lineage": (),
    "questions": ("thread_id",),
    "chained_questions": ("thread_id",),
    "requests": ("thread_id", "job_id"),
}
