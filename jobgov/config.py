"""Library defaults.

``SNAPSHOT_TIME`` is the instant the governance tables were exported; lookbacks
("failed in the last 24 hours") and staleness checks are measured from it, so
that a report over an export reads the same on any later day.  A session can
move it with the ``jobgov.snapshotTime`` setting; the value ``now`` measures
from the wall clock instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_TIME = "2026-12-01 00:00:00"
SNAPSHOT_CONF = "jobgov.snapshotTime"

HISTORY_DEPTH = 5          # rows in a run history
LOOKBACK_HOURS = 24        # failure lookback
SLA_SECONDS = 900          # duration limit of the SLA check
STALE_DAYS = 7             # a scheduled job with no run for this long is stale


def snapshot_time(spark: SparkSession) -> Column:
    """The instant lookbacks are measured from, as a timestamp column."""
    value = spark.conf.get(SNAPSHOT_CONF, None) or SNAPSHOT_TIME
    if value.strip().lower() == "now":
        return F.current_timestamp()
    return F.to_timestamp(F.lit(value))
