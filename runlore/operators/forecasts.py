"""Models that predict run failures, run durations and request load from historical data.

Each model is fitted on data before a cutoff and applied to the rest. Predictions are returned
alongside actual values so that accuracy can be measured. Fitting uses only aggregations, with no
iterative passes over the history.
"""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage
from runlore.operators.joins import lookup_join
from runlore.operators.requests import each_once, request_hour
from runlore.operators.run_stats import (
    IS_SUCCESS_OR_FAILURE,
    IS_FAILED_OR_TIMED_OUT,
    IS_SUCCESS_WITH_DURATION,
)

# Features other than the job that are known when a run starts and may affect its failure risk.
CONTEXT_FEATURES = {
    "trigger": "coalesce(triggered_by, '')",
    "day_part": "hour(start_time) div 4",
}
# The expected failure count at which a feature's observed effect and the prior have equal weight.
PRIOR_STRENGTH = 50

HOURS_PER_WEEK = 7 * 24
# Half-life of the exponential decay used to weight past weeks of requests.
HALF_LIFE_WEEKS = 8


def predict_run_failure(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the ``probability`` of failure or timeout for each run at or after ``cutoff``.

    The job's historical failure rate is shrunk towards the global rate when it has few runs
    (empirical Bayes), then multiplied by factors for the trigger and the time of day.
    """
    outcomes = runs.where(IS_SUCCESS_OR_FAILURE).selectExpr(
        "run_id",
        "job_id",
        "start_time",
        f"{IS_FAILED_OR_TIMED_OUT} AS failed",
        *(f"{expr} AS {name}" for name, expr in CONTEXT_FEATURES.items()),
    )
    train_df, test_df = _split_at_cutoff(outcomes, cutoff)
    counts = stage(
        train_df.groupBy("job_id", *CONTEXT_FEATURES).agg(
            F.expr("count(*) AS runs"), F.expr("count_if(failed) AS failures")
        )
    )
    per_job = counts.groupBy("job_id").agg(
        F.expr("sum(runs) AS runs"), F.expr("sum(failures) AS failures")
    )
    prior_rate, weight = _estimate_failure_prior(per_job)
    job_rates = per_job.selectExpr(
        "job_id",
        f"(failures + {prior_rate * weight}D) / (runs + {weight}D) AS job_rate",
    )
    counts_with_rates = counts.join(job_rates, "job_id")
    factor = f"(sum(failures) + {PRIOR_STRENGTH}) / (sum(runs * job_rate) + {PRIOR_STRENGTH})"
    scored = lookup_join(test_df, job_rates, ["job_id"], spread_by="run_id", how="left")
    risk_expr = f"coalesce(job_rate, {prior_rate}D)"
    for name in CONTEXT_FEATURES:
        factors = stage(
            counts_with_rates.groupBy(name).agg(F.expr(f"{factor} AS {name}_factor"))
        )
        scored = lookup_join(scored, factors, [name], spread_by="run_id", how="left")
        risk_expr += f" * coalesce({name}_factor, 1)"
    return scored.selectExpr(
        "run_id", "job_id", "failed", f"least({risk_expr}, 1) AS probability"
    )


def _estimate_failure_prior(per_job: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean failure rate and its effective sample size in runs.

    Higher variance between jobs gives a weaker prior. The variance is estimated from how often two
    runs of the same job both fail (the method of moments for a beta prior). A job's weight grows
    with its run count, but saturates so that a hot job cannot dominate the estimate.
    """

    def weighted_mean(expr: str) -> str:
        weight = "(runs - 1) / (runs + 20)"
        return f"coalesce(try_divide(sum({weight} * {expr}), sum({weight})), 0)"

    prior_rate, mean, second_moment = per_job.selectExpr(
        "coalesce(avg(failures / runs), 0.5)",
        weighted_mean("failures / runs"),
        weighted_mean("failures / runs * try_divide(failures - 1, runs - 1)"),
    ).first()
    variance = max(second_moment - mean**2, 1e-4)
    return prior_rate, max(mean * (1 - mean) / variance - 1, 0.0)


def predict_run_duration(
    jobs: DataFrame, runs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the duration (``predicted_seconds``) of each successful run at or after ``cutoff``.

    Uses the job's median, which minimises log-ratio error and is robust to stuck runs. Jobs without
    history fall back to the median for their job type, then to the run-weighted global median.
    """
    train_df, test_df = _split_at_cutoff(runs.where(IS_SUCCESS_WITH_DURATION), cutoff)
    per_job = train_df.groupBy("job_id").agg(
        F.expr("count(*) AS runs"), _median("duration_seconds").alias("of_job")
    )
    job_types = jobs.selectExpr("job_id", "lower(job_type) AS job_type")
    stats = stage(per_job.join(job_types, "job_id", "full"))
    (global_median,) = (
        stats.where("runs > 0").select(_median("of_job", weight="runs")).first()
    )
    per_type = stats.groupBy("job_type").agg(_median("of_job").alias("of_type"))
    medians = lookup_join(
        stats, per_type, ["job_type"], spread_by="job_id", how="left"
    ).selectExpr("job_id", "coalesce(of_job, of_type) AS seconds")
    return lookup_join(
        test_df, stage(medians), ["job_id"], spread_by="run_id", how="left"
    ).selectExpr(
        "run_id",
        "job_id",
        "duration_seconds",
        f"coalesce(seconds, {global_median or 1}D) AS predicted_seconds",
    )


def _median(column: str, weight: str = "1") -> Column:
    """Return an aggregate for the median of positive values rounded to four significant digits.

    The aggregation buffer holds a count per distinct value, so rounding bounds its size. Unlike a
    sketch, the result does not depend on how the input is partitioned.
    """
    unit = f"power(10, greatest(floor(log10({column})) - 3, 0))"
    return F.expr(f"percentile(rint({column} / {unit}) * {unit}, 0.5, {weight})")


def _split_at_cutoff(runs: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("start_time") < cutoff
    return runs.where(is_before_cutoff), runs.where(~is_before_cutoff)


def forecast_hourly_requests(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return hourly actual ``requests`` and their ``forecast`` for the week starting at ``cutoff``.

    ``cutoff`` must be on an hour boundary. The log is aggregated to hourly counts first, so only
    8,760 rows per year are shuffled to a single task.
    """
    end = cutoff + timedelta(weeks=1)
    counts = (
        each_once(log.where(F.col("request_time") < end), request_hour())
        .groupBy("hour")
        .agg(F.expr("count(*) AS requests"))
    )
    calendar = log.sparkSession.range(
        int(cutoff.timestamp()), int(end.timestamp()), 3600, 1
    )
    hours = calendar.selectExpr("timestamp_seconds(id) AS hour").join(
        counts, "hour", "full"
    )
    series = hours.selectExpr(
        f"(unix_seconds(hour) - {int(cutoff.timestamp())}) DIV 3600 AS ahead",
        "coalesce(requests, 0) AS requests",
    )

    def add_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        past = pdf[pdf["ahead"] < 0]
        horizon = pdf[pdf["ahead"] >= 0]
        history = np.bincount(-1 - past["ahead"], past["requests"], HOURS_PER_WEEK)[
            ::-1
        ]
        return horizon.sort_values("ahead").assign(forecast=forecast_next_week(history))

    schema = "ahead bigint, requests bigint, forecast double"
    hour_expr = f"timestamp_seconds({int(cutoff.timestamp())} + 3600 * ahead) AS hour"
    forecast_df = series.groupBy().applyInPandas(add_forecast, schema)
    return forecast_df.selectExpr(hour_expr, "requests", "forecast")


def forecast_next_week(hourly_counts: np.ndarray) -> np.ndarray:
    """Forecast a week of hourly counts from the weekly trend and weekday and hour seasonality.

    Uses all complete weeks, with exponentially decaying weights. The product of the weekday and
    hour-of-day shares is less noisy than the observed hour-of-week share, so the observed share is
    shrunk towards that product and contributes only as far as deviations exceed sampling noise.
    """
    if not hourly_counts.any():
        return np.zeros(HOURS_PER_WEEK)
    week_count = max(
        1, (len(hourly_counts) - np.flatnonzero(hourly_counts)[0]) // HOURS_PER_WEEK
    )
    weeks = hourly_counts[-week_count * HOURS_PER_WEEK :].reshape(week_count, 7, 24)
    weights = 0.5 ** (np.arange(week_count)[::-1] / HALF_LIFE_WEEKS)
    # Rescale so a weighted count has the same sampling variance as a raw count of equal size.
    observed = np.tensordot(weights * weights.sum() / (weights @ weights), weeks, 1)
    total = max(observed.sum(), 1e-9)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / total
    dispersion = np.mean((observed - expected) ** 2 / np.maximum(expected, 1e-9))
    seasonality = observed + (expected - observed) / max(dispersion, 1)
    return (
        seasonality / total * _forecast_weekly_total(weeks.sum(axis=(1, 2)), weights)
    ).ravel()


def _forecast_weekly_total(totals: np.ndarray, weights: np.ndarray) -> float:
    """Forecast next week's total. Medians make the trend robust to outages and one-off jumps."""
    slopes, slope = (totals[2:] - totals[:-2]) / 2, 0
    if len(totals) >= 4:
        slope = np.quantile(slopes, 0.5, weights=weights[2:], method="inverted_cdf")
    recent_totals = totals[-3:]
    return max(
        np.median(recent_totals + slope * np.arange(len(recent_totals), 0, -1)), 0
    )
