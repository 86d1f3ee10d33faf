"""Learned estimates judged on held-out data."""

import pytest
from pyspark.sql import functions as F

from jobgov import runners
from jobgov.plans import learning
from jobgov.sources.tables import GovernanceTables, read_table


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_failure_risk_ranks_failures_first(spark, base):
    t = GovernanceTables.from_dir(spark, base)
    assert learning.risk_auc(t.runs, t.jobs) >= 0.70


def test_failure_risk_scores_every_last_month_row(spark, base):
    t = GovernanceTables.from_dir(spark, base)
    scored = runners.run_failure_risk(spark, base)
    want = t.runs.where(F.col("result_state").isNotNull()
                        & (F.col("period_start_time") >= "2026-11-01")
                        & (F.col("period_start_time") < "2026-12-01")).count()
    assert scored.count() == want
    bounds = scored.agg(F.min("failure_probability"), F.max("failure_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_forecast_beats_platform_median(spark, base):
    t = GovernanceTables.from_dir(spark, base)
    err = learning.forecast_error(t.runs).agg(F.avg("log_error"), F.avg("naive_log_error")).first()
    assert err[0] <= err[1]


def test_anomalies_are_far_from_typical(spark, base):
    an = runners.run_duration_anomalies(spark, base).collect()
    assert an
    assert all(abs(r.robust_z) > 3.5 for r in an)
    assert all((r.direction == "slow") == (r.run_duration_seconds > r.typical_seconds)
               for r in an)
