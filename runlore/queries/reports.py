"""Queries for rendering Markdown job health reports and their individual sections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore.operators import reports
from runlore.operators.run_stats import job_stats
from runlore.plans import knowledge_base
from runlore.plans.workspace import Workspace
from runlore.queries import DEFAULT_AS_OF
from runlore.sources.tables import read_table, read_tables


def report_title_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the title and overview of each job's report."""
    jobs = read_table(spark, data_dir, "jobs")
    return jobs.select("job_id", reports.title_section().alias("section"))


def report_configuration_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each job's configuration table, including its parsed tags."""
    jobs = read_table(spark, data_dir, "jobs")
    return jobs.select("job_id", reports.configuration_section().alias("section"))


def report_statistics_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each job's run statistics table."""
    stats = job_stats(*read_tables(spark, data_dir, "jobs", "job_runs"))
    return stats.select("job_id", reports.statistics_section().alias("section"))


def report_last_run_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a table describing each job's latest run."""
    stats = job_stats(*read_tables(spark, data_dir, "jobs", "job_runs"))
    return stats.select("job_id", reports.last_run_section().alias("section"))


def report_recent_runs_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a table of each job's ten most recent runs."""
    sections = reports.with_recent_runs_section(
        *read_tables(spark, data_dir, "jobs", "job_runs")
    )
    return sections.selectExpr("job_id", "recent_section AS section")


def report_errors_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a table of the five most frequent errors for each job that has errors."""
    jobs, runs = read_tables(spark, data_dir, "jobs", "job_runs")
    sections = reports.error_sections(runs).join(jobs.select("job_id"), "job_id")
    return sections.selectExpr("job_id", "errors_section AS section")


def publish_job_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write one report file per job and return each report with its write status."""
    jobs, runs = read_tables(spark, data_dir, "jobs", "job_runs")
    workspace = Workspace.scratch(spark)
    export = knowledge_base.publish_reports(
        workspace, jobs, runs, as_of, keep_content=True
    )
    knowledge_base.save_file_listing(workspace)
    report_cols = ["total_runs", "recent_rows", "error_rows", "content"]
    return export.manifest.selectExpr(
        "job_id", "file_name", "error IS NULL AS written", *report_cols
    )


def markdown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's job count and a Markdown table of their first 50 jobs."""
    jobs_with_owner = read_table(spark, data_dir, "jobs").filter("owner IS NOT NULL")
    display_cols = ["job_id", "job_name", "description"]
    tables = reports.markdown_tables(
        jobs_with_owner, ["owner"], display_cols, order=["job_id"]
    )
    return (
        jobs_with_owner.groupBy("owner")
        .agg(F.expr("count(*) AS job_count"))
        .join(tables, "owner")
    )
