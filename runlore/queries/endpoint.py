"""Monitoring queries over the serving endpoint's request log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from runlore import schemas
from runlore.errors import MissingInputError
from runlore.frames import create_local_dataframe
from runlore.operators import requests
from runlore.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count and mean latency for each of the latest 24 hours with traffic."""
    try:
        request_log = read_table(spark, data_dir, "request_log")
    except MissingInputError:
        log.warning("There is no request log yet; it appears with the first request.")
        request_log = create_local_dataframe(
            spark, [], schemas.schema_to_ddl(schemas.REQUEST_LOG)
        )
    return requests.hourly_requests(request_log)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency, per day and overall."""
    return requests.latency_percentiles(read_table(spark, data_dir, "request_log"))


def model_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, errors and latency for each served model version."""
    return requests.model_version_health(read_table(spark, data_dir, "request_log"))


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent questions, to help decide what to document or precompute."""
    return requests.frequent_questions(read_table(spark, data_dir, "request_log"))


def job_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs mentioned by name in questions, with their request and failure counts."""
    return requests.job_mentions(
        *read_tables(spark, data_dir, "request_log", "jobs", "job_runs")
    )
