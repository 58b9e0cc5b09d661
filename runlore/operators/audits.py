"""Data quality checks for the invariants that reports and searches rely on."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.functions.columns import sql_string_literal
from runlore.functions.file_names import is_page, page_job_id, page_file_name
from runlore.functions.vectors import is_valid_vector
from runlore.operators.joins import lookup_join
from runlore.operators.run_stats import HAS_ERROR, STATUS_COUNTS

_HAS_FINAL_STATUS = f"status IN {tuple(STATUS_COUNTS)}"

# Maps each rule name to the SQL predicate that is true when a run violates it.
RUN_AUDIT_RULES = {
    "unknown_job": "current_name IS NULL",
    "name_differs": "job_name != current_name",
    "unknown_status": f"NOT {_HAS_FINAL_STATUS}",
    "missing_time": "start_time IS NULL OR end_time IS NULL OR duration_seconds IS NULL",
    "negative_duration": "duration_seconds < 0",
    "end_differs": "duration_seconds IS NOT NULL AND elapsed_micros IS NOT NULL"
    " AND NOT elapsed_micros <=> try_multiply(duration_seconds, 1000000)",
    "error_on_success": f"status = 'SUCCESS' AND {HAS_ERROR}",
    "missing_error": f"{_HAS_FINAL_STATUS} AND status != 'SUCCESS' AND ({HAS_ERROR}) IS NOT TRUE",
}


def violated_rules(rules: Mapping[str, str]) -> Column:
    """Return an array column naming the rules whose SQL predicate is true, in the given order."""
    checks = ", ".join(
        f"if({condition}, array('{n}'), array())" for n, condition in rules.items()
    )
    return F.expr(f"concat({checks})")


def audit_run_history(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run and violated audit rule."""
    job_names = jobs.selectExpr("job_id", "job_name AS current_name")
    return (
        lookup_join(runs, job_names, ["job_id"], spread_by="run_id", how="left")
        .selectExpr(
            "*", "unix_micros(end_time) - unix_micros(start_time) AS elapsed_micros"
        )
        .select(
            "run_id",
            F.explode(violated_rules(RUN_AUDIT_RULES)).alias("problem"),
            "job_id",
        )
    )


def audit_document_folder(
    files: DataFrame, jobs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the state of each page in a folder listing, plus a row for each missing job page.

    Publishing never deletes files, so pages of renamed or deleted jobs need manual cleanup.
    """
    pages = files.filter(is_page("file_name")).select(
        "file_name", page_job_id("file_name").alias("job_id"), "modified_at"
    )
    expected = jobs.select(
        "job_id", page_file_name("job_name", "job_id").alias("expected_name")
    )
    last_starts = runs.groupBy("job_id").agg(F.expr("max(start_time) AS last_start"))
    with_job = lookup_join(
        pages, expected, ["job_id"], spread_by="file_name", how="left"
    )
    page_states = lookup_join(
        with_job, last_starts, ["job_id"], spread_by="file_name", how="left"
    ).selectExpr(
        "file_name",
        "job_id",
        """CASE WHEN job_id IS NULL THEN 'no_id'
                WHEN expected_name IS NULL THEN 'unknown_job'
                WHEN file_name != expected_name THEN 'misnamed'
                WHEN last_start > modified_at THEN 'outdated'
                ELSE 'current' END AS state""",
    )
    expected_pages = expected.selectExpr(
        "expected_name AS file_name", "job_id", "'missing' AS state"
    )
    return page_states.unionByName(expected_pages.join(pages, "file_name", "left_anti"))


def index_status(chunks: DataFrame, index: DataFrame, dimensions: int) -> DataFrame:
    """Return a one-row summary of a vector index's readiness and drift from the chunk table."""
    # Replace texts with digests and vectors with a validity flag to reduce shuffle size.
    digest = "unhex(sha2(content, 256))"
    chunk_digests = chunks.selectExpr(
        "chunk_id", "true AS is_chunk", f"{digest} AS wanted"
    )
    index_digests = index.withColumn(
        "usable", is_valid_vector("embedding", dimensions)
    ).selectExpr("chunk_id", "usable", f"{digest} AS held")
    counts = chunk_digests.join(index_digests, "chunk_id", "full").selectExpr(
        "count(is_chunk) AS chunk_rows",
        "count(usable) AS indexed_rows",
        "count_if(usable IS NULL) AS missing",
        "count_if(is_chunk IS NULL) AS orphaned",
        "count_if(is_chunk AND usable IS NOT NULL AND NOT wanted <=> held) AS stale",
        "count_if(NOT usable) AS unusable",
    )
    return counts.selectExpr(
        "*", "indexed_rows > 0 AS ready", "missing + orphaned + stale = 0 AS is_current"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, row count and non-null count."""
    column_stats = ", ".join(
        f"struct({position} AS position, {sql_string_literal(name)} AS column_name, "
        f"{sql_string_literal(data_type)} AS data_type, count(*) AS table_rows, "
        f"count(`{name}`) AS filled_rows)"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
        "inline(columns)"
    )
