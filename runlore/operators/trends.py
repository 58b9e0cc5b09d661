"""Run history trends: daily health, active jobs, concurrency and duration regressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.functions.columns import percentiles
from runlore.operators.joins import lookup_join
from runlore.operators.ranking import with_range_id
from runlore.operators.run_stats import (
    IS_SUCCESS_WITH_DURATION,
    RECENT_RUNS,
    recent_runs,
    status_count_aggs,
)

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def compute_daily_run_health(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute run counts, success rate and 7-day rolling success rate per job type and day."""
    started_runs = runs.filter("start_time IS NOT NULL")
    joined_df = lookup_join(
        started_runs, jobs.select("job_id", "job_type"), ["job_id"], spread_by="run_id"
    )
    window_7d = "(PARTITION BY job_type ORDER BY run_date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return (
        joined_df.groupBy("job_type", F.expr("date(start_time) AS run_date"))
        .agg(*status_count_aggs())
        .selectExpr(
            "job_type",
            "run_date",
            "total_runs AS runs",
            "success_count AS successes",
            "failed_count AS failures",
            "timeout_count AS timeouts",
            "success_count / total_runs AS success_rate",
            f"sum(success_count) OVER {window_7d} / sum(total_runs) OVER {window_7d} AS success_rate_7d",
        )
    )


def estimate_active_jobs(
    runs: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct job count over each trailing window, for every day that has runs.

    Builds one HyperLogLog sketch per day and merges the sketches instead of re-aggregating runs.
    """
    daily_sketches = (
        runs.filter("start_time IS NOT NULL")
        .groupBy(F.expr("date(start_time) AS day"))
        .agg(
            F.expr("count(*) AS runs"),
            F.expr(f"hll_sketch_agg(job_id, {SKETCH_BITS}) AS jobs"),
        )
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(jobs) FILTER (WHERE age < {n})) AS jobs_{n}d"
        )
        for n in window_days
    ]
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(F.expr("day + age AS run_date"))
        .agg(F.expr("sum(runs) FILTER (WHERE age = 0) AS runs"), *estimates)
        .filter("runs IS NOT NULL")
    )


def compute_peak_concurrency(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent runs per cluster type, and when it was first reached.

    Concurrency is a running sum of start (+1) and end (-1) events. To avoid processing a whole
    cluster type in one task, the sum is computed in two stages: first within segments bounded by
    day and range partition, then across the segments.
    """
    completed_runs = runs.filter("end_time > start_time")
    joined_df = lookup_join(
        completed_runs,
        jobs.select("job_id", "cluster_type"),
        ["job_id"],
        "run_id",
        "left",
    )
    event_deltas = (
        joined_df.selectExpr(
            "coalesce(cluster_type, 'unknown') AS cluster_type",
            "inline(array((start_time AS at, 1 AS step), (end_time AS at, -1 AS step)))",
        )
        .groupBy("cluster_type", "at")
        .agg(F.expr("count_if(step > 0) AS started"), F.expr("sum(step) AS net"))
    )
    segment_keys = ["cluster_type", "run_date", "range_id"]
    segments = (
        with_range_id(event_deltas, ["cluster_type", "at"])
        .selectExpr("*", "date(at) AS run_date")
        .selectExpr(
            "*",
            f"sum(net) OVER (PARTITION BY {', '.join(segment_keys)} ORDER BY at) AS rise",
        )
        .groupBy(segment_keys)
        .agg(
            F.expr("sum(started) AS started"),
            F.expr("sum(net) AS net"),
            F.expr("max(rise) FILTER (WHERE started > 0) AS rise"),
            F.expr("min_by(at, struct(-rise, at)) FILTER (WHERE started > 0) AS at"),
        )
    )
    segment_offset = (
        "sum(net) OVER (PARTITION BY cluster_type ORDER BY run_date, range_id) - net"
    )
    return (
        segments.selectExpr("*", f"{segment_offset} + rise AS active")
        .filter("started > 0")
        .groupBy("cluster_type", "run_date")
        .agg(
            F.expr("sum(started) AS started_runs"),
            F.expr("max(active) AS peak_runs"),
            F.expr("min_by(at, struct(-active, at)) AS peak_time"),
        )
    )


def estimate_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each job's successful runs."""
    return (
        runs.filter("status = 'SUCCESS' AND duration_seconds IS NOT NULL")
        .groupBy("job_id")
        .agg(
            F.expr("count(*) AS runs"),
            *percentiles("duration_seconds", (50, 90, 99), "sec"),
        )
    )


def detect_duration_regressions(
    runs: DataFrame, n: int = RECENT_RUNS, slowdown_threshold: float = 1.5
) -> DataFrame:
    """Compare the median duration of each job's ``n`` latest successful runs with earlier ones.

    Jobs with fewer than ``n`` earlier successful runs are excluded. Both medians are exact. They
    are computed from a per-job duration histogram, with recent runs subtracted from the baseline,
    so a skewed job's runs are never shuffled to a single task.
    """
    successful_runs = runs.filter(IS_SUCCESS_WITH_DURATION)
    all_durations = successful_runs.selectExpr(
        "job_id", "duration_seconds", "0 AS recent", "1 AS earlier"
    )
    recent_durations = recent_runs(successful_runs, n).selectExpr(
        "job_id", "duration_seconds", "1", "-1"
    )
    histogram = (
        all_durations.union(recent_durations)
        .groupBy("job_id", "duration_seconds")
        .agg(F.expr("sum(recent) AS recent"), F.expr("sum(earlier) AS earlier"))
    )
    count_exprs = [
        f"sum({period}) OVER (PARTITION BY job_id ORDER BY duration_seconds {frame}) AS {period}_{suffix}"
        for period in ("recent", "earlier")
        for suffix, frame in (
            ("so_far", "ROWS UNBOUNDED PRECEDING"),
            ("total", _UNBOUNDED_FRAME),
        )
    ]
    return (
        histogram.selectExpr("*", *count_exprs)
        .groupBy("job_id")
        .agg(
            F.expr("sum(earlier) AS earlier_runs"),
            _median_from_counts("recent"),
            _median_from_counts("earlier"),
        )
        .filter(f"earlier_runs >= {n}")
        .selectExpr("*", "recent_median_sec / earlier_median_sec AS ratio")
        .selectExpr("*", f"ratio >= {slowdown_threshold} AS slower")
    )


def _median_from_counts(period: str) -> Column:
    """Compute the median duration from cumulative counts by averaging the low and high medians."""
    low, high = (
        f"min(duration_seconds) FILTER (WHERE 2 * {period}_so_far {op} {period}_total)"
        for op in (">=", ">")
    )
    return F.expr(f"{low} / 2 + {high} / 2 AS {period}_median_sec")
