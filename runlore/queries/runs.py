"""Queries for job and run statistics and listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlore.operators import audits, fleet, ranking, run_stats, trends
from runlore.queries import DEFAULT_AS_OF
from runlore.sources.tables import read_table, read_tables


def job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's definition, run counts, success rate, durations and latest run."""
    return run_stats.job_stats(*read_tables(spark, data_dir, "jobs", "job_runs"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return a deterministic preview of statistics for ``n`` jobs, aggregating only their runs."""
    jobs, runs = read_tables(spark, data_dir, "jobs", "job_runs")
    job_ids = [job_id for (job_id,) in ranking.preview(jobs, ["job_id"], n).collect()]
    stats = run_stats.job_stats(
        *(df.filter(df["job_id"].isin(job_ids)) for df in (jobs, runs))
    )
    metric_cols = "total_runs", "success_count", "failed_count", "success_rate_pct"
    return ranking.preview(stats, ["job_id", "job_name", *metric_cols], n)


def job_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, mean duration and latest start time per job, to sanity-check a load."""
    return run_stats.build_job_overview(
        *read_tables(spark, data_dir, "jobs", "job_runs")
    )


def total_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all job runs."""
    return read_table(spark, data_dir, "job_runs").selectExpr("count(*) AS total_runs")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each job, including deleted jobs, for a status dashboard."""
    return run_stats.get_latest_runs(read_table(spark, data_dir, "job_runs"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's ten most recent runs, formatted for display."""
    ranked_runs = run_stats.recent_runs(read_table(spark, data_dir, "job_runs"))
    return run_stats.format_run_details(ranked_runs, "job_id", "rank")


def job_run_history(
    spark: SparkSession, data_dir: str, job_id: int | None = None
) -> DataFrame:
    """Return all runs of a job, ranked newest first. Defaults to the job with the most runs."""
    runs = read_table(spark, data_dir, "job_runs")
    return run_stats.get_run_history(
        runs, run_stats.find_job_with_most_runs(runs) if job_id is None else job_id
    )


def jobs_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join jobs with their runs for ad-hoc analysis, keeping jobs that have never run."""
    joined_df = run_stats.join_jobs_with_runs(
        *read_tables(spark, data_dir, "jobs", "job_runs")
    )
    job_cols = ["job_name", "job_type", "owner", "cluster_type"]
    run_cols = ["status", "start_time", "duration_seconds", "triggered_by"]
    return joined_df.select("job_id", "run_id", *job_cols, *run_cols)


def job_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each job's JSON tags into key-value rows; invalid tags produce no rows."""
    return fleet.job_tags(read_table(spark, data_dir, "jobs"))


def job_type_summary(
    spark: SparkSession, data_dir: str, job_type: str = "ML"
) -> DataFrame:
    """Summarize the ten most recent runs of each job of the given type."""
    return fleet.job_type_summary(
        *read_tables(spark, data_dir, "jobs", "job_runs"), job_type
    )


def longest_job_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job with the longest average duration, along with its tasks."""
    return fleet.longest_job_tasks(*read_tables(spark, data_dir, "jobs", "job_runs"))


def longest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 longest runs with their job owners."""
    return fleet.longest_runs(*read_tables(spark, data_dir, "jobs", "job_runs"))


def dormant_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find cleanup candidates: jobs that have never run or have not run in the last 30 days."""
    return fleet.dormant_jobs(*read_tables(spark, data_dir, "jobs", "job_runs"), as_of)


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's job, run and failure counts, currently failing jobs and worst job."""
    return fleet.owner_scorecard(*read_tables(spark, data_dir, "jobs", "job_runs"))


def team_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly runtime and the portion spent on unsuccessful runs."""
    return fleet.team_runtime(*read_tables(spark, data_dir, "jobs", "job_runs"))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily run counts and success rate per job type, with a rolling seven-day rate."""
    return trends.compute_daily_run_health(
        *read_tables(spark, data_dir, "jobs", "job_runs")
    )


def active_jobs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active job counts per day and over rolling 7-day and 30-day windows."""
    return trends.estimate_active_jobs(read_table(spark, data_dir, "job_runs"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent runs per cluster type, for capacity planning."""
    return trends.compute_peak_concurrency(
        *read_tables(spark, data_dir, "jobs", "job_runs")
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles of each job's successful runs, for setting timeouts."""
    return trends.estimate_duration_percentiles(read_table(spark, data_dir, "job_runs"))


def duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job's ten most recent successful runs are slower than its earlier ones."""
    return trends.detect_duration_regressions(read_table(spark, data_dir, "job_runs"))


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored runs that violate data quality rules the reports rely on, one row per violation."""
    return audits.audit_run_history(*read_tables(spark, data_dir, "jobs", "job_runs"))
