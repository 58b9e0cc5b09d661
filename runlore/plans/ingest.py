"""Ingest job definitions and run records into persistent tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore import schemas
from runlore.errors import IntegrityError
from runlore.frames import RowCounter
from runlore.functions.tags import default_tags
from runlore.operators.records import (
    IS_VALID,
    validate_records,
    build_runs_from_records,
)
from runlore.plans.workspace import Workspace
from runlore.sources.catalog import CatalogTable
from runlore.sources.keyed_table import KeyedTable
from runlore.sources.tables import conform_to_schema, require_non_null

log = logging.getLogger(__name__)


def load_jobs(workspace: Workspace, jobs: DataFrame) -> DataFrame:
    """Overwrite the job table and return it. Null tags are replaced with the defaults.

    Required columns are validated first, so invalid input leaves the existing table unchanged.
    """
    jobs = conform_to_schema(jobs, schemas.JOBS)
    require_non_null(jobs, schemas.JOBS)
    tagged_jobs = jobs.withColumn("tags", F.coalesce("tags", default_tags("job_type")))
    _replace(workspace, workspace.jobs, tagged_jobs)
    return workspace.jobs.read()


def import_runs(workspace: Workspace, runs: DataFrame) -> DataFrame:
    """Overwrite the run table with already-typed runs and return it."""
    runs = conform_to_schema(runs, schemas.JOB_RUNS)
    require_non_null(runs, schemas.JOB_RUNS)
    return _overwrite_runs(workspace, runs)


def load_runs(workspace: Workspace, records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Overwrite the run table with runs parsed from the valid records and return it."""
    records = conform_to_schema(records, schemas.RUN_RECORDS)
    require_non_null(records, schemas.RUN_RECORDS)
    validated_df = validate_records(records, jobs)
    invalid_count = (
        validated_df.filter(f"NOT {IS_VALID}").select("record_id").distinct().count()
    )
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "Left out %d invalid records.",
        invalid_count,
    )
    return _overwrite_runs(workspace, build_runs_from_records(validated_df))


def quarantine_records(
    workspace: Workspace, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Store the invalid records, whole and with their reasons, and return that table."""
    records = conform_to_schema(records, schemas.RUN_RECORDS)
    validated_df = validate_records(records, jobs)
    # Shuffle only the IDs of valid records, which is enough to deduplicate and count them.
    validation_results = validated_df.selectExpr(
        "record_id",
        f"if({IS_VALID}, NULL, struct({', '.join(schemas.QUARANTINE.names)})) AS bad",
    )
    valid_counter = RowCounter(validation_results.distinct(), where="bad IS NULL")
    invalid_df = valid_counter.rows.filter("bad IS NOT NULL").select("bad.*")
    invalid_count = _replace(workspace, workspace.quarantine, invalid_df)
    valid_count = valid_counter.count
    input_count = records.select("record_id").distinct().count()
    if valid_count + invalid_count != input_count:
        raise IntegrityError(
            f"{valid_count} good and {invalid_count} bad records do not add up to {input_count}."
        )
    log.info(
        "Of %d records, %d are good and %d in quarantine.",
        input_count,
        valid_count,
        invalid_count,
    )
    return workspace.quarantine.read()


def _replace(workspace: Workspace, table: CatalogTable, rows: DataFrame) -> int:
    workspace.ensure_schema()
    if table.exists():
        log.warning("%s exists already; its rows will be replaced.", table.name)
    table.ensure()
    return table.overwrite(rows)


def _overwrite_runs(workspace: Workspace, runs: DataFrame) -> DataFrame:
    # Sort each file by start time to enable data skipping for queries on recent runs.
    _replace(workspace, workspace.runs, runs.sortWithinPartitions("start_time"))
    history = get_history(workspace)
    if history.table.exists():
        history.start_from(workspace.runs.read(), afresh=True)
    return workspace.runs.read()


class RunHistory:
    """A persistent run table that supports upserts of new and corrected records.

    Each run stores its source ``record_id``, so stale and duplicate records are ignored, and its
    latest ``merge_action``: inserted, updated or kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        ddl = f"{schemas.schema_to_ddl(schemas.JOB_RUNS)}, record_id bigint, merge_action string"
        self.table = KeyedTable(spark, path, ddl, ["run_id"])

    def read(self) -> DataFrame:
        """Return the runs with their ``merge_action``."""
        return self.table.read().select(*schemas.JOB_RUNS.names, "merge_action")

    def start_from(self, runs: DataFrame, afresh: bool = False) -> None:
        """Initialize the table from ``runs``; set ``afresh`` to overwrite an existing table."""
        with self.table.lease():
            if afresh or not self.table.exists():
                metadata_exprs = ["bigint(NULL) AS record_id", "'kept' AS merge_action"]
                self.table.replace(
                    conform_to_schema(runs, schemas.JOB_RUNS).selectExpr(
                        "*", *metadata_exprs
                    )
                )

    def merge(self, records: DataFrame, jobs: DataFrame) -> None:
        """Upsert the valid records, committing only after all written rows have been read back."""
        with self.table.lease():
            self.apply(records, jobs)

    def apply(self, records: DataFrame, jobs: DataFrame) -> None:
        """Like ``merge``, but the caller must already hold the lease."""
        runs = build_runs_from_records(
            validate_records(conform_to_schema(records, schemas.RUN_RECORDS), jobs)
        )
        insert_counter = RowCounter(
            self.table.newer(runs, "record_id"), where="NOT is_stored"
        )
        action_expr = "if(is_stored, 'updated', 'inserted') AS merge_action"
        upsert_count = self.table.upsert(
            insert_counter.rows.selectExpr(*runs.columns, action_expr)
        )
        log.info(
            "Inserted %d runs and updated %d.",
            insert_counter.count,
            upsert_count - insert_counter.count,
        )


def get_or_create_history(workspace: Workspace) -> RunHistory:
    """Return the workspace's run history, seeding it on first use from the run table, if any."""
    history = get_history(workspace)
    if workspace.runs.exists():
        history.start_from(workspace.runs.read())
    return history


def read_current_runs(workspace: Workspace) -> DataFrame:
    """Return the workspace's runs from the last full load, with all later upserts applied."""
    history = get_history(workspace)
    return (
        history.read().drop("merge_action")
        if history.table.exists()
        else workspace.runs.read()
    )


def get_history(workspace: Workspace) -> RunHistory:
    """Return the workspace's run history. Its table does not exist until the first merge."""
    return RunHistory(workspace.spark, workspace.path(f"live/{workspace.runs_table}"))
