"""Table-level views of job lineage: readers and writers, hand-offs between
jobs, contested tables and freshness.

All inputs are JOB lineage events that carry a job id.  Table names are
compared exactly as stored: case and surrounding spaces make different
tables; null and '' mean "no table" where a table is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgov.functions import present
from jobgov.operators import graph
from jobgov.operators.running import day_number, greatest_before
from jobgov.plans import catalog_health, lookups
from jobgov.session import stored


def job_events(lineage: DataFrame) -> DataFrame:
    """JOB events with a job id, flattened."""
    return (lineage
            .where((F.col("entity_type") == F.lit("JOB"))
                   & F.col("entity_metadata.job_info.job_id").isNotNull())
            .select(F.col("entity_metadata.job_info.job_id").alias("job_id"),
                    "source_table_full_name", "target_table_full_name",
                    "created_by", "event_date", "event_time"))


def reads(lineage: DataFrame) -> DataFrame:
    """(job_id, table_name, event_date, event_time) per read event."""
    ev = job_events(lineage).where(present("source_table_full_name"))
    return ev.select("job_id", F.col("source_table_full_name").alias("table_name"),
                     "event_date", "event_time")


def writes(lineage: DataFrame) -> DataFrame:
    """(job_id, table_name, event_date, event_time) per write event."""
    ev = job_events(lineage).where(present("target_table_full_name"))
    return ev.select("job_id", F.col("target_table_full_name").alias("table_name"),
                     "event_date", "event_time")


def table_edges(lineage: DataFrame) -> DataFrame:
    """Distinct (src, dst) table edges of JOB events naming both tables."""
    ev = job_events(lineage).where(present("source_table_full_name")
                                   & present("target_table_full_name"))
    return ev.select(F.col("source_table_full_name").alias("src"),
                     F.col("target_table_full_name").alias("dst")).distinct()


def table_readers_writers(lineage: DataFrame) -> DataFrame:
    """Per table, role ('reads' or 'writes') and job: events and last day."""
    both = (reads(lineage).withColumn("role", F.lit("reads"))
            .unionByName(writes(lineage).withColumn("role", F.lit("writes"))))
    return both.groupBy("table_name", "role", "job_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_date").alias("last_event_date"))


def multi_writer_tables(lineage: DataFrame) -> DataFrame:
    """Tables written by at least two jobs, with the sorted writer ids."""
    per_table = writes(lineage).select("table_name", "job_id").distinct()
    return (per_table.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("writer_count"),
                 F.array_sort(F.collect_list("job_id")).alias("writers"))
            .where(F.col("writer_count") >= 2))


def job_table_handoffs(lineage: DataFrame) -> DataFrame:
    """(upstream job, downstream job, table): the first writes what the second reads.

    Both sides are reduced to distinct (job, table) pairs before the equi-join
    on the table, so repeated events never multiply the join.
    """
    w = writes(lineage).select(F.col("job_id").alias("upstream_job_id"), "table_name").distinct()
    r = reads(lineage).select(F.col("job_id").alias("downstream_job_id"), "table_name").distinct()
    return (w.join(r, "table_name")
            .where(F.col("upstream_job_id") != F.col("downstream_job_id"))
            .select("upstream_job_id", "downstream_job_id", "table_name"))


def table_freshness(lineage: DataFrame) -> DataFrame:
    """Per written table: last write time, the job that wrote then (smallest
    id on ties) and the number of writer jobs.

    The minimum of (-time, job id) is the latest write with the smallest job
    id, so one partial aggregate answers both without a join.
    """
    w = writes(lineage)
    pick = F.min(F.struct(F.negative(F.unix_micros("event_time")).alias("t"), "job_id"))
    return (w.groupBy("table_name")
            .agg(pick.alias("p"), F.max("event_time").alias("last_write_time"),
                 F.countDistinct("job_id").alias("writer_jobs"))
            .select("table_name", "last_write_time",
                    F.col("p.job_id").alias("last_writer_job_id"), "writer_jobs"))


def approx_table_reader_counts(lineage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Read events and an estimate of distinct reading jobs per table."""
    return reads(lineage).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("read_events"),
        F.approx_count_distinct("job_id", rsd).alias("reader_jobs"))


def lineage_downstream_impact(lineage: DataFrame) -> DataFrame:
    """Per source table: distinct tables reachable downstream and the
    farthest least-hop distance among them."""
    return graph.reach(table_edges(lineage)).select(
        F.col("node").alias("table_name"), F.col("reached").alias("downstream_tables"),
        F.col("farthest").cast("int").alias("max_hops"))


def table_lineage_depth(lineage: DataFrame) -> DataFrame:
    """Least number of edges from a raw table (never a target) to each table."""
    return graph.distance_from_roots(table_edges(lineage)).select(
        F.col("node").alias("table_name"), F.col("depth").cast("int").alias("depth"))


def table_data_age(lineage: DataFrame) -> DataFrame:
    """Per table written from others: its last write, and the latest read of raw data that can have reached it.

    Raw tables are never written from others.  Data moves on only in time order: an event passes on what
    was written to its source strictly before.  Each round carries what was fresher in the last one an event
    further, for all events at once; it ends when nothing fresher arrives.  A way that comes back to a table brings it nothing new, so
    there are at most as many rounds as tables on one way.  ``raw_data_time`` is null for tables that
    no raw data reaches.
    """
    named = job_events(lineage).where(present("source_table_full_name") & present("target_table_full_name"))
    tables, events = graph.numbered(named.select(
        F.col("source_table_full_name").alias("src"), F.col("target_table_full_name").alias("dst"),
        F.col("event_time").alias("at")).distinct())
    none = F.lit(None).cast("timestamp")
    direct = events.where("not src_reached").select("dst", "at", F.col("at").alias("raw"), "dst_leads")
    # Only tables that are read again pass data on; writes of all others wait for the end.
    moved = events.where("src_reached and dst_leads").select("src", "dst", "at", none.alias("raw"))
    fresh = direct.where("dst_leads")
    while not fresh.isEmpty():
        moved = stored(_with_data_held(moved, fresh))
        fresh = moved.where("fresher")
    ends = events.where("src_reached and not dst_leads").select("src", "dst", "at", none.alias("raw"))
    ends = _with_data_held(ends, direct.where("dst_leads").unionByName(moved, allowMissingColumns=True))
    columns = ["dst", "at", "raw"]
    return (direct.select(columns).unionByName(moved.select(columns)).unionByName(ends.select(columns))
            .groupBy(F.col("dst").alias("number")).agg(F.max("at").alias("last_write_time"), F.max("raw").alias("raw_data_time"))
            .join(tables, "number").select(F.col("node").alias("table_name"), "last_write_time", "raw_data_time"))


def _with_data_held(events: DataFrame, written: DataFrame) -> DataFrame:
    """Events (src, dst, at, raw) with the latest raw data that ``written`` (dst, at, raw) brought to their
    source strictly before, and whether it is ``fresher`` than what they had."""
    steps = events.select(F.col("src").alias("table"), "at", F.lit(0).alias("write"), "dst", F.col("raw").alias("had")).unionByName(
        written.where("raw is not null").select(F.col("dst").alias("table"), "at", F.lit(1).alias("write"), "raw"),
        allowMissingColumns=True)
    # Events without a time come before all others.
    day = F.coalesce(day_number("at"), F.lit(-2**40))
    held = greatest_before(steps.withColumn("day", day), ["table"], "day", ["at", "write"], "raw", "held").where("write = 0")
    return held.select(F.col("table").alias("src"), "dst", "at", F.greatest("had", "held").alias("raw"),
                       F.coalesce(F.col("held") > F.col("had"), F.col("held").isNotNull() & F.col("had").isNull()).alias("fresher"))


def lineage_cycles(lineage: DataFrame) -> DataFrame:
    """Tables that feed back into themselves, with the size of their cycle set."""
    return graph.cycle_members(table_edges(lineage)).select(
        F.col("node").alias("table_name"), "cycle_size")


def job_flow_components(lineage: DataFrame) -> DataFrame:
    """Jobs connected through tables they hand to each other, grouped: the
    component id is the smallest job id of the group.

    All readers and writers of a table that has both are connected, so each
    is linked to the smallest of them alone.
    """
    written, read = (side(lineage).select("table_name", "job_id").distinct() for side in (writes, reads))
    users = (written.withColumn("writes", F.lit(1)).unionByName(read.withColumn("writes", F.lit(0))))
    tables = users.groupBy("table_name").agg(
        F.min("job_id").alias("dst"), F.min("writes").alias("least"), F.max("writes").alias("most"))
    handed = tables.where("least = 0 and most = 1").select("table_name", "dst")
    links = (users.join(handed, "table_name").where("job_id <> dst")
             .select(F.col("job_id").alias("src"), "dst").distinct())
    return graph.connected_components(links).select(
        F.col("node").alias("job_id"), F.col("component").alias("component_id"),
        F.col("size").alias("component_size"))


def tables_at_risk(lineage: DataFrame, runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Tables that failing jobs write, and all tables derived from them: the
    steps from the nearest failure, the smallest failing job id that near,
    and that job's label and creator."""
    failing = catalog_health.consecutive_failures(runs).select("job_id")
    written = (writes(lineage).select("job_id", "table_name").distinct()
               .join(failing, "job_id", "left_semi")
               .select(F.col("table_name").alias("node"), F.col("job_id").alias("label")))
    reached = graph.nearest_sources(written, table_edges(lineage)).select(
        F.col("node").alias("table_name"), "hops", F.col("label").alias("failing_job_id"))
    about = (lookups.job_labels(jobs).join(lookups.job_creators(jobs), "job_id")
             .withColumnRenamed("job_id", "failing_job_id"))
    return reached.join(about, "failing_job_id", "left").select(
        "table_name", "hops", "failing_job_id",
        F.coalesce("label", "failing_job_id").alias("job_label"), "creator")


HOUR = 3600


def run_of_lineage_event(lineage: DataFrame, runs: DataFrame) -> DataFrame:
    """The run that made each distinct table read or write of a job, and its outcome.

    A run is going from the start to the end of each of its timeline rows.  If several
    runs of the job are going at the event, the one that started last is taken, ties to the greater run_id; without
    any, the event is kept with 0 ``going_runs``.  Events and timeline rows meet by job and clock hour, so a
    busy job is dealt out by time.
    """
    events = job_events(lineage).select("job_id", "event_time", F.col("source_table_full_name").alias("source_table"),
                                        F.col("target_table_full_name").alias("target_table")).distinct()
    span = F.sequence(F.floor(F.unix_seconds("period_start_time") / HOUR), F.floor(F.unix_seconds("period_end_time") / HOUR))
    periods = (runs.where("period_start_time < period_end_time").select("job_id", "run_id", "period_start_time", "period_end_time").distinct()
               .withColumn("hour", F.explode(span)))
    outcomes = catalog_health.run_outcomes(runs).select("job_id", "run_id", "first_start", "final_state")
    instants = events.select("job_id", "event_time", F.floor(F.unix_seconds("event_time") / HOUR).alias("hour")).distinct()
    going = (instants.join(periods, ["job_id", "hour"])
             .where("period_start_time <= event_time and event_time < period_end_time")
             .select("job_id", "event_time", "run_id").distinct()
             .join(outcomes, ["job_id", "run_id"]).groupBy("job_id", "event_time")
             .agg(F.count(F.lit(1)).alias("going_runs"), F.max(F.struct("first_start", "run_id", "final_state")).alias("run")))
    return (events.join(going, ["job_id", "event_time"], "left")
            .select("job_id", "event_time", "source_table", "target_table", F.col("run.run_id").alias("run_id"),
                    F.col("run.final_state").alias("final_state"), F.coalesce("going_runs", F.lit(0).cast("bigint")).alias("going_runs")))


def writes_outside_jobs(lineage: DataFrame) -> DataFrame:
    """Tables that jobs write and that others write too: by whom, how often and when last.

    A write belongs to a job if its event is one of a job or names one.  Events of one instant count as one write.
    """
    table = F.col("target_table_full_name").alias("table_name")
    of_job = F.coalesce(F.col("entity_type") == "JOB", F.lit(False)) | F.col("entity_metadata.job_info.job_id").isNotNull()
    written = lineage.where(present("target_table_full_name"))
    by_jobs = written.where(of_job).groupBy(table).agg(F.max("event_time").alias("last_job_write_time"))
    others = (written.where(~of_job).groupBy(table, "entity_type", "created_by")
              .agg(F.count_distinct("event_time").alias("writes"), F.max("event_time").alias("last_write_time")))
    return others.join(by_jobs, "table_name")
