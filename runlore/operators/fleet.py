"""Fleet-wide reports on job duration, inactivity, ownership and runtime cost."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.functions.tags import parse_tags, get_string_tag
from runlore.functions.text import task_names
from runlore.operators import run_stats
from runlore.operators.joins import prefilter_if_broadcastable
from runlore.operators.ranking import top_n_rows


def job_tags(jobs: DataFrame) -> DataFrame:
    """Return one row per job and tag, omitting jobs with missing or invalid tags."""
    tags = jobs.select(
        "job_id", F.posexplode(parse_tags("tags")).alias("offset", "tag")
    )
    return tags.selectExpr(
        "job_id",
        "tag.key AS tag_key",
        "offset + 1 AS position",
        "tag.value AS tag_value",
    )


def job_type_summary(
    jobs: DataFrame, runs: DataFrame, job_type: str, n: int = run_stats.RECENT_RUNS
) -> DataFrame:
    """Summarise the latest ``n`` runs of each job of the given type."""
    filtered_jobs = jobs.filter(F.col("job_type") == job_type)
    recent_stats = (
        run_stats.recent_runs(
            prefilter_if_broadcastable(runs, filtered_jobs, ["job_id"]), n
        )
        .groupBy("job_id")
        .agg(*run_stats.status_count_aggs(), *run_stats.duration_aggs())
    )
    return (
        filtered_jobs.join(recent_stats, "job_id", "left")
        .fillna(0, run_stats.COUNT_COLUMNS)
        .select(
            "job_id",
            "job_name",
            "owner",
            F.expr("total_runs AS recent_runs"),
            "success_count",
            "failed_count",
            run_stats.success_rate(),
            *run_stats.DURATION_COLUMNS,
        )
    )


def longest_job_tasks(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the job with the highest mean duration and its sorted, distinct task names."""
    longest_job = (
        runs.filter("duration_seconds IS NOT NULL")
        .groupBy("job_id")
        .agg(F.expr("avg(duration_seconds) AS avg_duration_sec"))
        .join(jobs.select("job_id", "job_name"), "job_id")
        .orderBy(F.desc("avg_duration_sec"), "job_id")
        .limit(1)
    )
    return (
        runs.select("job_id", "tasks")
        .join(F.broadcast(longest_job), "job_id")
        .withColumn("task", F.explode_outer(task_names("tasks")))
        .groupBy("job_id", "job_name", "avg_duration_sec")
        .agg(F.expr("sort_array(collect_set(task)) AS tasks"))
    )


def longest_runs(jobs: DataFrame, runs: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` longest runs across all jobs, with their job owners."""
    runs_with_duration = runs.filter("duration_seconds IS NOT NULL")
    top_runs = top_n_rows(runs_with_duration, [F.desc("duration_seconds"), "run_id"], n)
    return top_runs.join(jobs.select("job_id", "owner"), "job_id", "left").select(
        "rank",
        "run_id",
        "job_id",
        "job_name",
        "owner",
        "status",
        "start_time",
        "duration_seconds",
    )


def dormant_jobs(
    jobs: DataFrame, runs: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return jobs that started no run in the ``days`` before ``as_of``, with their idle days."""
    as_of_col = F.lit(as_of)
    last_starts = (
        runs.filter(F.col("start_time") < as_of_col)
        .groupBy("job_id")
        .agg(F.expr("max(start_time) AS last_start"))
    )
    last_start = F.col("last_start")
    idle_days = (
        F.timestamp_diff("DAY", last_start, as_of_col).cast("int").alias("idle_days")
    )
    return (
        jobs.join(last_starts, "job_id", "left")
        .filter(last_start.isNull() | (last_start < as_of - timedelta(days=days)))
        .select("job_id", "job_name", "owner", "schedule_cron", last_start, idle_days)
    )


def owner_scorecard(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return job, run, failure and failing-job counts and the worst job per normalised owner."""
    return (
        run_stats.job_stats(jobs, runs, last_run=["status"])
        .withColumnRenamed("last_run_status", "status")
        .groupBy(F.expr("coalesce(nullif(lower(trim(owner)), ''), 'unowned') AS owner"))
        .agg(
            F.expr("count(*) AS job_count"),
            F.expr("sum(total_runs) AS total_runs"),
            F.expr("sum(failed_count) AS failed_runs"),
            F.expr(f"count_if({run_stats.IS_FAILED_OR_TIMED_OUT}) AS broken_jobs"),
            F.expr(
                "min_by(job_id, struct(-failed_count, job_id)) FILTER (WHERE failed_count > 0)"
                " AS worst_job_id"
            ),
        )
    )


def team_runtime(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return total runtime, unsuccessful runtime and monthly share per team tag and month."""
    per_job = (
        runs.filter("start_time IS NOT NULL AND duration_seconds > 0")
        .groupBy("job_id", F.expr("trunc(start_time, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("sum(duration_seconds) AS total_seconds"),
            F.expr("sum(if(status = 'SUCCESS', 0, duration_seconds)) AS lost_seconds"),
        )
    )
    teams = jobs.select("job_id", get_string_tag("tags", "team").alias("team"))
    return (
        per_job.join(teams, "job_id", "left")
        .groupBy(F.expr("coalesce(team, 'untagged') AS team"), "month_start")
        .agg(
            *(
                F.expr(f"sum({c}) AS {c}")
                for c in ("runs", "total_seconds", "lost_seconds")
            )
        )
        .selectExpr(
            "*",
            "total_seconds / sum(total_seconds) OVER (PARTITION BY month_start) AS month_share",
        )
    )
