"""Queries for job failures, outages and root cause analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlore.operators import causes, failures, run_stats
from runlore.queries import DEFAULT_AS_OF
from runlore.sources.tables import read_table, read_tables


def failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jobs by failure rate and list each job's most common errors."""
    return failures.failure_ranking(*read_tables(spark, data_dir, "jobs", "job_runs"))


def most_failed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job with the most failures, broken down by error message."""
    return failures.most_failed_job(*read_tables(spark, data_dir, "jobs", "job_runs"))


def recent_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the jobs that failed in the seven days before ``as_of``, with their latest error."""
    return failures.recent_failures(
        *read_tables(spark, data_dir, "jobs", "job_runs"), as_of
    )


def task_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs and jobs that include each task, and compute those runs' failure rate."""
    return failures.task_failure_rates(read_table(spark, data_dir, "job_runs"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's streaks of consecutive failed or timed-out runs, with time to recovery."""
    return failures.failure_streaks(read_table(spark, data_dir, "job_runs"))


def error_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each error per job, including errors too rare for the job's report."""
    return run_stats.count_error_occurrences(read_table(spark, data_dir, "job_runs"))


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent errors for each job."""
    return run_stats.top_errors(read_table(spark, data_dir, "job_runs"))


def frequent_errors_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: messages that each account for at least 1% of all errors."""
    return causes.frequent_errors(read_table(spark, data_dir, "job_runs"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors across all jobs by signature, ignoring numbers and stack traces."""
    return causes.error_signatures(read_table(spark, data_dir, "job_runs"))


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster errors that differ by one token, such as a table name, to find widespread causes."""
    return causes.error_families(read_table(spark, data_dir, "job_runs"))


def co_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that fail in the same hour with the same error, suggesting a shared root cause."""
    return causes.co_failure_groups(read_table(spark, data_dir, "job_runs"))
