"""Backtests that fit models on historical data and compare predictions with holdout actuals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runlore.operators import forecasts
from runlore.queries import DEFAULT_AS_OF
from runlore.sources.tables import read_table, read_tables

HOLDOUT_PERIOD = timedelta(days=30)


def predict_run_failure(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the failure or timeout probability at start time for each run in the last 30 days."""
    runs = read_table(spark, data_dir, "job_runs")
    return forecasts.predict_run_failure(runs, as_of - HOLDOUT_PERIOD)


def predict_run_duration(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the duration of each successful run in the last 30 days."""
    jobs, runs = read_tables(spark, data_dir, "jobs", "job_runs")
    return forecasts.predict_run_duration(jobs, runs, as_of - HOLDOUT_PERIOD)


def forecast_hourly_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the last week's hourly request counts with a forecast fitted on earlier data."""
    request_log = read_table(spark, data_dir, "request_log")
    return forecasts.forecast_hourly_requests(request_log, as_of - timedelta(weeks=1))
