"""Per-job run statistics: counts, durations, latest runs and frequent errors.

Runs are aggregated per job before being joined to the job table, so even a heavily skewed job
shuffles only one row per task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.functions.display import format_minute
from runlore.operators.joins import lookup_join
from runlore.operators.ranking import with_global_row_number, top_n_per_group

RECENT_RUNS = 10
TOP_ERRORS = 5

# Maps each terminal run status to its count column. Other statuses count only toward the total.
STATUS_COUNTS = {
    "SUCCESS": "success_count",
    "FAILED": "failed_count",
    "TIMEDOUT": "timeout_count",
    "CANCELLED": "cancelled_count",
}
COUNT_COLUMNS = ["total_runs", *STATUS_COUNTS.values()]
DURATION_COLUMNS = ["avg_duration_sec", "min_duration_sec", "max_duration_sec"]

# Maps the columns of a job's latest run to their aliases in the job statistics.
LAST_RUN_COLUMNS = {
    "status": "last_run_status",
    "start_time": "last_run_start",
    "duration_seconds": "last_run_duration_sec",
    "tasks": "last_run_tasks",
    "triggered_by": "last_run_triggered_by",
    "run_url": "last_run_url",
}

HAS_ERROR = "error_message != ''"
IS_FAILED = "status = 'FAILED'"
IS_FAILED_OR_TIMED_OUT = "status IN ('FAILED', 'TIMEDOUT')"
IS_SUCCESS_OR_FAILURE = "status IN ('SUCCESS', 'FAILED', 'TIMEDOUT')"
IS_SUCCESS_WITH_DURATION = (
    "status = 'SUCCESS' AND start_time IS NOT NULL AND duration_seconds > 0"
)


def latest_first_order() -> list[Column]:
    """Return sort keys for runs: start time descending with nulls last, then run ID descending."""
    return [F.desc("start_time"), F.desc("run_id")]


def latest_run_agg(*columns: str) -> Column:
    """Aggregate to the latest run, as a struct of its start time, run ID and the given columns."""
    fields = dict.fromkeys(["start_time", "run_id", *columns])
    return F.expr(f"max(struct({', '.join(fields)})) AS newest")


def last_run_columns(columns: Iterable[str] = LAST_RUN_COLUMNS) -> list[Column]:
    """Extract fields from a ``latest_run_agg`` struct, aliased per ``LAST_RUN_COLUMNS``."""
    return [
        F.expr(f"newest.{column} AS {LAST_RUN_COLUMNS[column]}") for column in columns
    ]


def status_count_aggs() -> list[Column]:
    """Return aggregates for the total and per-status run counts."""
    status_exprs = [
        f"count_if(status = '{s}') AS {alias}" for s, alias in STATUS_COUNTS.items()
    ]
    return [F.expr(expr) for expr in ["count(*) AS total_runs", *status_exprs]]


def duration_aggs() -> list[Column]:
    """Return aggregates for the mean (rounded to whole seconds), minimum and maximum duration."""
    return [
        F.expr("round(avg(duration_seconds)) AS avg_duration_sec"),
        F.expr("min(duration_seconds) AS min_duration_sec"),
        F.expr("max(duration_seconds) AS max_duration_sec"),
    ]


def success_rate() -> Column:
    """Compute the success percentage from the status counts, to one decimal; null if no runs."""
    return F.expr(
        "round(try_divide(success_count, total_runs) * 100, 1) AS success_rate_pct"
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each job."""
    latest_runs = runs.groupBy("job_id").agg(latest_run_agg(*LAST_RUN_COLUMNS))
    return latest_runs.select(
        "job_id", F.expr("newest.run_id AS last_run_id"), *last_run_columns()
    )


def job_stats(
    jobs: DataFrame, runs: DataFrame, last_run: Sequence[str] = tuple(LAST_RUN_COLUMNS)
) -> DataFrame:
    """Compute each job's run counts, success rate, durations and latest run in a single pass.

    ``last_run`` selects the latest-run columns to include; the rest are pruned from the scan.
    """
    stats_df = runs.groupBy("job_id").agg(
        *status_count_aggs(), *duration_aggs(), latest_run_agg(*last_run)
    )
    stat_columns = [
        *COUNT_COLUMNS,
        success_rate(),
        *DURATION_COLUMNS,
        *last_run_columns(last_run),
    ]
    joined_df = jobs.join(stats_df, "job_id", "left").fillna(0, COUNT_COLUMNS)
    return joined_df.select(*jobs.columns, *stat_columns)


def build_job_overview(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each job's run counts, mean duration and latest start time, ordered by job ID."""
    stats_df = runs.groupBy("job_id").agg(
        *status_count_aggs(), *duration_aggs(), F.expr("max(start_time) AS last_run")
    )
    return (
        jobs.join(stats_df, "job_id", "left")
        .fillna(0, COUNT_COLUMNS)
        .selectExpr(
            "job_id",
            "job_name",
            "job_type",
            "total_runs",
            "success_count AS success",
            "failed_count AS failed",
            "timeout_count AS timed_out",
            "cancelled_count AS cancelled",
            "avg_duration_sec",
            "last_run",
        )
        .orderBy("job_id")
    )


def join_jobs_with_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join jobs to their runs, keeping a single row for each job that has never run.

    An outer join cannot broadcast its preserved side and would shuffle the entire run history.
    Instead, runs are lookup-joined to jobs, and the jobs without runs are unioned in.
    """
    runs = runs.drop("job_name")
    jobs_without_runs = jobs.join(
        runs.select("job_id").distinct(), "job_id", "left_anti"
    )
    matched_df = lookup_join(runs, jobs, ["job_id"], spread_by="run_id")
    return matched_df.unionByName(jobs_without_runs, allowMissingColumns=True)


def format_run_details(runs: DataFrame, *leading_columns: str) -> DataFrame:
    """Format runs for display: ``leading_columns`` first, times as text, null errors as blanks."""
    return runs.select(
        *leading_columns,
        "run_id",
        "status",
        format_minute("start_time").alias("start_time"),
        format_minute("end_time").alias("end_time"),
        "duration_seconds",
        "triggered_by",
        "tasks",
        F.expr("coalesce(error_message, '') AS error_message"),
        "run_url",
    )


def recent_runs(runs: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """Return the ``n`` latest runs for each job, with their ``rank``."""
    return top_n_per_group(runs, ["job_id"], latest_first_order(), n)


def filter_runs_by_job(runs: DataFrame, job_id: int | None) -> DataFrame:
    """Filter runs to a single job. The predicate is pushed down to the scan."""
    return runs.filter(F.col("job_id") == job_id)


def get_run_history(runs: DataFrame, job_id: int | None) -> DataFrame:
    """Return all runs of a job formatted for display, with ``position`` 1 for the latest."""
    numbered_df = with_global_row_number(
        filter_runs_by_job(runs, job_id).drop("job_name"),
        latest_first_order(),
        "position",
    )
    return format_run_details(numbered_df, "job_id", "position")


def find_job_with_most_runs(runs: DataFrame) -> int | None:
    """Return the ID of the job with the most runs, or ``None`` if there are no runs."""
    top_job = runs.groupBy("job_id").count().orderBy(F.desc("count"), "job_id").first()
    return top_job.job_id if top_job else None


def filter_runs_with_errors(runs: DataFrame) -> DataFrame:
    """Return the runs with a non-empty error message, regardless of status."""
    return runs.filter(HAS_ERROR)


def count_error_occurrences(runs: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each error message per job and status."""
    grouped_errors = filter_runs_with_errors(runs).groupBy(
        "job_id", "error_message", "status"
    )
    return grouped_errors.agg(F.expr("count(*) AS occurrences"))


def top_errors(runs: DataFrame, n: int = TOP_ERRORS) -> DataFrame:
    """Return each job's ``n`` most frequent (error message, status) pairs, with their ``rank``."""
    order_by = [F.desc("occurrences"), "error_message", "status"]
    ranked_df = top_n_per_group(count_error_occurrences(runs), ["job_id"], order_by, n)
    return ranked_df.select("job_id", "rank", "error_message", "status", "occurrences")
