"""Task dependency graphs of the current task definitions.

Within a job, each current task depends on the keys in its
``depends_on_keys``; keys match by exact text and graphs never cross jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgov.operators import graph
from jobgov.plans import lookups


def dependency_edges(tasks: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct (job_id, task_key, dep_key) for every non-null listed key."""
    cur = current if current is not None else lookups.current_tasks(tasks)
    return (cur.select("job_id", "task_key",
                       F.explode(F.array_distinct("depends_on_keys")).alias("dep_key"))
            .where(F.col("dep_key").isNotNull()))


def dangling_task_dependencies(tasks: DataFrame) -> DataFrame:
    """Listed dependencies that are the task itself ('self') or no current
    task of the job ('missing')."""
    cur = lookups.current_tasks(tasks)
    deps = dependency_edges(tasks, cur)
    keys = cur.select("job_id", F.col("task_key").alias("dep_key"), F.lit(True).alias("known"))
    return (deps.join(keys, ["job_id", "dep_key"], "left")
            .select("job_id", "task_key", "dep_key",
                    F.when(F.col("dep_key") == F.col("task_key"), F.lit("self"))
                    .when(F.col("known").isNull(), F.lit("missing")).alias("problem"))
            .where(F.col("problem").isNotNull()))


def _known_edges(tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current task nodes, and the edges to dependencies that are current
    tasks of the same job."""
    cur = lookups.current_tasks(tasks)
    nodes = cur.select("job_id", F.col("task_key").alias("node"))
    edges = (dependency_edges(tasks, cur)
             .join(nodes.withColumnRenamed("node", "dep_key"), ["job_id", "dep_key"], "left_semi")
             .select("job_id", F.col("task_key").alias("src"), F.col("dep_key").alias("dst")))
    return nodes, edges


def task_upstream_closure(tasks: DataFrame) -> DataFrame:
    """Every task each current task depends on, directly or not, with the
    least number of dependency hops.  Keys naming no current task are leaves."""
    edges = dependency_edges(tasks).select(
        "job_id", F.col("task_key").alias("src"), F.col("dep_key").alias("dst"))
    return graph.closure(edges, ["job_id"]).select(
        "job_id", F.col("src").alias("task_key"), F.col("dst").alias("upstream_key"),
        F.col("hops").cast("int").alias("hops"))


def task_dependency_levels(tasks: DataFrame) -> DataFrame:
    """Execution level of every current task; null on or above a cycle."""
    nodes, edges = _known_edges(tasks)
    return graph.longest_path_levels(nodes, edges, ["job_id"]).select(
        "job_id", F.col("node").alias("task_key"), "level")


def task_dependency_cycles(tasks: DataFrame) -> DataFrame:
    """Current tasks on a dependency cycle, with the size of their cycle set."""
    _, edges = _known_edges(tasks)
    return graph.cycle_members(edges, ["job_id"]).select(
        "job_id", F.col("node").alias("task_key"), "cycle_size")
