"""Queries for ingesting jobs and runs into tables."""

from pyspark.sql import DataFrame, SparkSession

from runlore.plans import ingest
from runlore.plans.workspace import Workspace
from runlore.session import new_temp_path
from runlore.sources.tables import read_table, read_tables


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job definitions into a catalog table, verify it, and read it back."""
    return ingest.load_jobs(
        Workspace.scratch(spark), read_table(spark, data_dir, "jobs")
    )


def load_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw scheduler records into a typed run table, and read it back."""
    records, jobs = read_tables(spark, data_dir, "run_records", "jobs")
    return ingest.load_runs(Workspace.scratch(spark), records, jobs)


def quarantine_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid run records and return the checked fields with the rejection reasons."""
    records, jobs = read_tables(spark, data_dir, "run_records", "jobs")
    return ingest.quarantine_records(Workspace.scratch(spark), records, jobs).select(
        "record_id",
        "run_id",
        "job_id",
        "status",
        "start_text",
        "duration_text",
        "reasons",
    )


def upsert_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run history, upsert new and corrected records into it, and read it back."""
    runs, records, jobs = read_tables(
        spark, data_dir, "job_runs", "run_records", "jobs"
    )
    history = ingest.RunHistory(spark, new_temp_path(spark))
    history.start_from(runs)
    history.merge(records, jobs)
    return history.read()
