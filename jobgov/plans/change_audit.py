"""What changed between the versions of job definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgov.operators.running import day_number, last_before, running_total

#: Columns that order the versions of a job, those of its trigger last.
ORDER = ["change_time", "name", "creator_user_name", "run_as_user_name", "creator_id", "delete_time", "trigger_type", "paused",
         "cron", "timezone", "periodic_interval", "periodic_units"]
FIELDS = [c for c in ORDER if c not in ("change_time", "delete_time")] + ["deleted"]


def job_change_audit(jobs: DataFrame) -> DataFrame:
    """One row per version and field that differs from the version before it: job_id, version_number, field,
    change_time, old_value, new_value (as text).

    Equal rows are one version; versions of one instant are ordered by their other columns, nulls first.
    """
    trigger = {"cron": "schedule.quartz_cron_expression", "timezone": "schedule.timezone_id",
               "periodic_interval": "periodic.interval", "periodic_units": "periodic.units"}
    versions = (jobs.withColumns({name: F.col(f"trigger.{path}") for name, path in trigger.items()})
                .select("job_id", *ORDER).distinct()
                .withColumns({"day": day_number("change_time"), "one": F.lit(1), "deleted": F.col("delete_time").isNotNull()})
                .withColumn("values", F.array(*[F.col(f).cast("string") for f in FIELDS])))
    numbered = running_total(last_before(versions, ["job_id"], "day", ORDER, "values", "before"), ["job_id"], "day", ORDER, "one", "earlier")
    changes = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.get("before", F.lit(i)).alias("old_value"),
                                           F.get("values", F.lit(i)).alias("new_value")) for i, f in enumerate(FIELDS)]))
    return (numbered.where(F.col("before").isNotNull()).withColumn("change", changes)
            .where(~F.col("change.old_value").eqNullSafe(F.col("change.new_value")))
            .select("job_id", (F.col("earlier") + 1).cast("bigint").alias("version_number"), "change.field", "change_time",
                    "change.old_value", "change.new_value"))
