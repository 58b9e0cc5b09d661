"""Failure counts, rates and streaks for jobs and tasks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.functions.columns import collect_list_ordered
from runlore.functions.text import task_names
from runlore.operators.ranking import with_global_row_number, with_range_id
from runlore.operators.run_stats import (
    IS_SUCCESS_OR_FAILURE,
    IS_FAILED_OR_TIMED_OUT,
    IS_FAILED,
    TOP_ERRORS,
    latest_run_agg,
    top_errors,
)

RECENT_DAYS = 7


def failure_ranking(
    jobs: DataFrame, runs: DataFrame, n_errors: int = TOP_ERRORS
) -> DataFrame:
    """Rank jobs with at least one run by failure rate and list their most common errors."""
    counts = runs.groupBy("job_id").agg(
        F.expr("count(*) AS total_runs"),
        F.expr(f"count_if({IS_FAILED}) AS failed_runs"),
        F.expr(f"count_if({IS_FAILED}) / count(*) AS failure_rate"),
    )
    errors = (
        top_errors(runs.filter(IS_FAILED), n_errors)
        .groupBy("job_id")
        .agg(collect_list_ordered("error_message").alias("common_errors"))
    )
    stats = (
        jobs.select("job_id", "job_name")
        .join(counts, "job_id")
        .join(errors, "job_id", "left")
    )
    return with_global_row_number(
        stats, [F.desc("failure_rate"), "job_id"], "rank"
    ).selectExpr(
        "job_id",
        "job_name",
        "rank",
        "total_runs",
        "failed_runs",
        "failure_rate",
        "coalesce(common_errors, array()) AS common_errors",
    )


def failed_run_counts(runs: DataFrame) -> DataFrame:
    """Return the ``failed_runs`` count for each job with at least one failure."""
    return (
        runs.filter(IS_FAILED).groupBy("job_id").agg(F.expr("count(*) AS failed_runs"))
    )


def most_failed_job(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the job with the most failed runs, with one row per distinct error message."""
    top_job = (
        failed_run_counts(runs)
        .join(jobs.select("job_id", "job_name"), "job_id")
        .orderBy(F.desc("failed_runs"), "job_id")
        .limit(1)
    )
    return (
        runs.filter(IS_FAILED)
        .selectExpr("job_id", "coalesce(error_message, '') AS error_message")
        .join(F.broadcast(top_job), "job_id")
        .groupBy("job_id", "job_name", "failed_runs", "error_message")
        .agg(F.expr("count(*) AS occurrences"))
    )


def filter_recent_runs(
    runs: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return runs that started in the ``days`` before ``as_of``."""
    start = F.col("start_time")
    return runs.filter((start >= as_of - timedelta(days=days)) & (start < as_of))


def recent_failures(
    jobs: DataFrame, runs: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return jobs that failed in the ``days`` before ``as_of``, with their latest failure."""
    return (
        filter_recent_runs(runs, as_of, days)
        .filter(IS_FAILED)
        .groupBy("job_id")
        .agg(F.expr("count(*) AS failed_runs"), latest_run_agg("error_message"))
        .join(jobs, "job_id", "left")
        .selectExpr(
            "job_id",
            "job_name",
            "owner",
            "failed_runs",
            "newest.start_time AS last_failure",
            "newest.error_message AS last_error",
        )
    )


def task_failure_rates(runs: DataFrame) -> DataFrame:
    """Return each task's run count, job count and the failure rate of runs that include it."""
    # Each job has few distinct task lists, so pre-aggregating reduces the text to split.
    task_lists = runs.groupBy("job_id", "tasks").agg(
        F.expr("count(*) AS runs"), F.expr(f"count_if({IS_FAILED}) AS failed_runs")
    )
    return (
        task_lists.withColumn("task", F.explode(task_names("tasks")))
        .groupBy("task")
        .agg(
            F.expr("sum(runs) AS runs"),
            F.expr("count(DISTINCT job_id) AS job_count"),
            F.expr("sum(failed_runs) AS failed_runs"),
        )
        .selectExpr("*", "failed_runs / runs AS failure_rate")
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failed or timed-out runs, with recovery times.

    A window partitioned only by job would send a hot job's entire history to one task. Instead,
    the history is split into equal-sized ranges, streaks are computed within each range, and only
    the partial streaks at range boundaries are merged.
    """
    partial_streaks = _compute_partial_streaks(runs).selectExpr(
        "*",
        "if(piece = 0 OR recovered_at IS NULL, NULL, first_run_id) AS whole_streak",
    )
    return (
        partial_streaks.selectExpr(
            "*",
            f"count(recovered_at) OVER ({_preceding_rows_window('job_id, whole_streak', 'range_id, piece')})"
            " AS streak",
        )
        .groupBy("job_id", "whole_streak", "streak")
        .agg(
            F.expr(
                "min_by(first_run_id, range_id) FILTER (WHERE bad_runs > 0) AS first_run_id"
            ),
            F.expr("min(first_start) AS first_start"),
            F.expr("max(last_start) AS last_start"),
            F.expr("sum(bad_runs) AS bad_runs"),
            F.expr("max(recovered_at) AS recovered_at"),
        )
        .filter("bad_runs > 0")
        .drop("whole_streak", "streak")
        .selectExpr(
            "*", "timestampdiff(SECOND, first_start, recovered_at) AS recovery_seconds"
        )
    )


def _compute_partial_streaks(runs: DataFrame) -> DataFrame:
    """Compute failure streaks per job and range, each with the success that ends it, if any.

    Piece 0 is kept even without failures, because its success may end an earlier range's streak.
    """
    partition_by = "job_id, range_id"
    order_by = "start_time, run_id"
    outcomes = runs.filter(
        f"start_time IS NOT NULL AND {IS_SUCCESS_OR_FAILURE}"
    ).selectExpr("job_id", "start_time", "run_id", f"{IS_FAILED_OR_TIMED_OUT} AS bad")
    partitioned = with_range_id(outcomes, ["job_id", "start_time", "run_id"])
    return (
        partitioned.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place",
            f"count_if(NOT bad) OVER ({_preceding_rows_window(partition_by, order_by)}) AS piece",
        )
        .groupBy("job_id", "range_id", "piece")
        .agg(
            F.expr("min_by(run_id, place) AS first_run_id"),
            F.expr("min(start_time) FILTER (WHERE bad) AS first_start"),
            F.expr("max(start_time) FILTER (WHERE bad) AS last_start"),
            F.expr("count_if(bad) AS bad_runs"),
            F.expr("max(start_time) FILTER (WHERE NOT bad) AS recovered_at"),
        )
        .filter("bad_runs > 0 OR piece = 0")
    )


def _preceding_rows_window(keys: str, order: str) -> str:
    """Return a SQL window spec covering all rows in the partition before the current row."""
    return f"PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
