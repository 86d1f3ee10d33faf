"""Learned estimates over the run timeline: failure risk, duration forecasts
and duration anomalies.

All statistics are per-job aggregates (partial aggregation, so a very busy
job never lands whole in one task) joined back to the rows they describe;
the one fitted model is a Spark ML logistic regression trained on the
cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.functions import is_failure
from jobgov.operators.spread import spread_join
from jobgov.plans.versions import current_jobs

SMOOTHING = 20.0   # pseudo-rows of the overall failure rate added to each job's rate


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(value)))


def _completed(runs: DataFrame) -> DataFrame:
    return (runs.where(F.col("result_state").isNotNull())
            .withColumn("label", is_failure("result_state").cast("double")))


def _rates(history: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per-key row and failure counts of ``history``."""
    return history.groupBy(key).agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                                    F.sum("label").alias(f"{prefix}_f"))


def _features(rows: DataFrame, history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows with features computed from ``history`` (rows strictly earlier)."""
    job_stats = _rates(history, "job_id", "job")
    prior = float(history.agg(F.avg("label")).first()[0] or 0.0)
    trig = history.withColumn("trig", F.coalesce("trigger_type", F.lit("NONE")))
    trig_stats = _rates(trig, "trig", "trig")
    dev = current_jobs(jobs).select(
        "job_id", F.coalesce(F.col("name").startswith("[dev"), F.lit(False))
        .cast("double").alias("is_dev"))

    def smoothed(prefix: str) -> Column:
        n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0))
        f = F.coalesce(F.col(f"{prefix}_f"), F.lit(0.0))
        p = (f + F.lit(SMOOTHING * prior)) / (n + F.lit(SMOOTHING))
        p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
        return F.log(p / (F.lit(1.0) - p))

    about_jobs = job_stats.join(dev, "job_id", "full")
    triggered = rows.withColumn("trig", F.coalesce("trigger_type", F.lit("NONE")))
    return (spread_join(spread_join(triggered, about_jobs, ["job_id"], "left"), trig_stats, ["trig"], "left")
            .select("*",
                    smoothed("job").alias("job_logit"),
                    F.log1p(F.coalesce(F.col("job_n"), F.lit(0))).alias("job_volume"),
                    smoothed("trig").alias("trig_logit"),
                    F.sin(F.hour("period_start_time") * F.lit(6.283185307179586 / 24))
                    .alias("hour_sin"),
                    F.cos(F.hour("period_start_time") * F.lit(6.283185307179586 / 24))
                    .alias("hour_cos"))
            .fillna({"is_dev": 0.0}))


FEATURES = ["job_logit", "job_volume", "trig_logit", "hour_sin", "hour_cos", "is_dev"]


def run_failure_risk(runs: DataFrame, jobs: DataFrame, score_from="2026-11-01 00:00:00",
                     score_until="2026-12-01 00:00:00", fit_days: int = 31,
                     keep_label: bool = False) -> DataFrame:
    """Failure probability of every completed timeline row starting in
    [score_from, score_until), learned only from rows before score_from.

    The model is fitted on the ``fit_days`` before ``score_from`` with
    features from the rows before that; scoring uses features from all rows
    before ``score_from``.  No score sees its own row's outcome or any row
    starting at or after it.
    """
    start, end = _ts(score_from), _ts(score_until)
    fit_start = start - F.make_dt_interval(F.lit(int(fit_days)))
    done = _completed(runs)
    train_rows = done.where((F.col("period_start_time") >= fit_start)
                            & (F.col("period_start_time") < start))
    train_hist = done.where(F.col("period_start_time") < fit_start)
    train = _features(train_rows, train_hist, jobs)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)]).fit(train)
    score_rows = done.where((F.col("period_start_time") >= start)
                            & (F.col("period_start_time") < end))
    scored = model.transform(_features(score_rows, done.where(F.col("period_start_time")
                                                                < start), jobs))
    extra = ["label"] if keep_label else []
    return scored.select("job_id", "run_id", "period_start_time", *extra,
                         vector_to_array(F.col("probability"))[1].alias("failure_probability"))


def risk_auc(runs: DataFrame, jobs: DataFrame, **kwargs) -> float:
    """Area under the ROC curve of :func:`run_failure_risk` against the
    failure label of the scored rows (Spark ML's distributed evaluator)."""
    scored = (run_failure_risk(runs, jobs, **kwargs, keep_label=True))
    return BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability", labelCol="label",
        metricName="areaUnderROC").evaluate(scored)


# -- durations ------------------------------------------------------------------

def completed_runs(runs: DataFrame) -> DataFrame:
    """One row per finished run: its start, final state and duration."""
    from jobgov.plans.catalog_health import run_outcomes

    return (run_outcomes(runs).where(F.col("final_state").isNotNull()
                                     & F.col("run_duration_seconds").isNotNull())
            .select("job_id", "run_id", F.col("first_start").alias("period_start_time"),
                    "final_state", "run_duration_seconds"))


def duration_forecast(runs: DataFrame, half_life_days: float = 30.0, prior_runs: float = 10.0,
                      as_of=None) -> DataFrame:
    """Next-run duration forecast per job, on the log scale:

    * a time-decayed mean of the job's past run durations, weighting a run by
      2^(-age / half-life) with age measured from the job's newest run;
    * shrunk toward the median duration of all jobs with ``prior_runs``
      pseudo-runs, so a job with little or noisy history falls back to the
      platform-wide typical duration;
    * with a band of +-1.28 weighted standard deviations (about 80%).

    Two aggregations and a join per job; no per-job sort.
    """
    done = completed_runs(runs)
    if as_of is not None:
        done = done.where(F.col("period_start_time") < _ts(as_of))
    x = F.log1p(F.col("run_duration_seconds").cast("double"))
    overall = done.agg(F.percentile_approx(x, 0.5, 10_000)).first()[0]
    g = F.lit(float(overall) if overall is not None else 0.0)
    last = done.groupBy("job_id").agg(F.max("period_start_time").alias("last_start"))
    age_days = (F.unix_micros("last_start") - F.unix_micros("period_start_time")) / F.lit(86_400e6)
    w = F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days)))
    agg = (spread_join(done, last, ["job_id"]).select("job_id", "last_start", w.alias("w"), x.alias("x"))
           .groupBy("job_id", "last_start")
           .agg(F.count(F.lit(1)).alias("runs_used"), F.sum("w").alias("sw"),
                F.sum(F.col("w") * F.col("x")).alias("swx"),
                F.sum(F.col("w") * F.col("x") * F.col("x")).alias("swxx")))
    k = F.lit(float(prior_runs))
    own = F.col("swx") / F.col("sw")
    mean = (F.col("swx") + k * g) / (F.col("sw") + k)
    sd = F.sqrt(F.greatest(F.col("swxx") / F.col("sw") - own * own, F.lit(0.0)))
    return agg.select(
        "job_id", "runs_used", F.col("last_start").alias("last_run_start"),
        F.round(F.expm1(mean)).cast("bigint").alias("forecast_seconds"),
        F.round(F.expm1(F.greatest(mean - F.lit(1.2816) * sd, F.lit(0.0))))
        .cast("bigint").alias("forecast_low_seconds"),
        F.round(F.expm1(mean + F.lit(1.2816) * sd)).cast("bigint").alias("forecast_high_seconds"))


def run_duration_anomalies(runs: DataFrame, threshold: float = 3.5,
                           prior_runs: float = 10.0) -> DataFrame:
    """Completed runs whose duration is far from their job's normal one.

    Normal is the job's median log duration; the scale is its median absolute
    deviation (from approximate percentiles, so per-job work is a mergeable
    sketch).  Both are shrunk toward the median and spread of all runs with
    ``prior_runs`` pseudo-runs, so jobs with few runs are judged too.  A run is
    flagged when its robust z-score exceeds ``threshold``.
    """
    done = completed_runs(runs).withColumn(
        "x", F.log1p(F.col("run_duration_seconds").cast("double")))
    middle = lambda c: F.percentile_approx(c, 0.5, 10_000)
    overall = done.agg(middle("x")).first()[0] or 0.0
    spread = done.agg(middle(F.abs(F.col("x") - overall))).first()[0] or 0.0

    def shrunk(own: str, prior: float):
        return (F.col("job_runs") * F.col(own) + F.lit(prior_runs * prior)) / (F.col("job_runs") + F.lit(prior_runs))

    per_job = done.groupBy("job_id").agg(middle("x").alias("own_med"), F.count(F.lit(1)).alias("job_runs"))
    mad = (spread_join(done, per_job, ["job_id"]).groupBy("job_id")
           .agg(middle(F.abs(F.col("x") - F.col("own_med"))).alias("own_mad")))
    normal = per_job.join(mad, "job_id").select(
        "job_id", shrunk("own_med", overall).alias("med"), shrunk("own_mad", spread).alias("mad"))
    z = (F.col("x") - F.col("med")) / F.greatest(F.col("mad") * F.lit(1.4826), F.lit(0.05))
    return (spread_join(done, normal, ["job_id"])
            .select("job_id", "run_id", "period_start_time", "final_state",
                    "run_duration_seconds",
                    F.round(F.expm1("med")).cast("bigint").alias("typical_seconds"),
                    z.alias("robust_z"))
            .where(F.abs(F.col("robust_z")) > F.lit(float(threshold)))
            .withColumn("direction", F.when(F.col("robust_z") > 0, F.lit("slow"))
                        .otherwise(F.lit("fast"))))


def forecast_error(runs: DataFrame, split="2026-11-01 00:00:00") -> DataFrame:
    """Held-out check of :func:`duration_forecast`: forecasts from runs
    before ``split`` against each job's first run after it, with the naive
    forecast (median of all earlier runs of all jobs) alongside."""
    done = completed_runs(runs)
    cut = _ts(split)
    fc = duration_forecast(runs, as_of=split)
    after = done.where(F.col("period_start_time") >= cut)
    first_after = first_runs(after)
    naive = done.where(F.col("period_start_time") < cut).agg(
        F.percentile_approx("run_duration_seconds", 0.5, 10_000).alias("naive")).first()[0]
    return (first_after.join(fc, "job_id")
            .select("job_id", "run_duration_seconds", "forecast_seconds",
                    F.abs(F.log1p("forecast_seconds") - F.log1p("run_duration_seconds"))
                    .alias("log_error"),
                    F.abs(F.log1p(F.lit(naive)) - F.log1p("run_duration_seconds"))
                    .alias("naive_log_error")))


def first_runs(done: DataFrame) -> DataFrame:
    """Each job's earliest finished run."""
    pick = F.min(F.struct("period_start_time", "run_id", "run_duration_seconds"))
    return done.groupBy("job_id").agg(pick.alias("p")).select(
        "job_id", F.col("p.run_duration_seconds").alias("run_duration_seconds"))

