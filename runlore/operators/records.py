"""Validate raw scheduler records and parse them into typed runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.functions.columns import sql_string_literal
from runlore.functions.text import TASK_SEPARATOR
from runlore.operators.audits import violated_rules
from runlore.operators.joins import lookup_join
from runlore.operators.ranking import first_per_group

CONSOLE_URL = "https://console.example/"

# Maps each rejection reason to the SQL predicate that matches the invalid records.
VALIDATION_RULES = {
    "no_run_id": "run_id IS NULL",
    "no_job_id": "job_id IS NULL",
    "no_status": "status IS NULL",
    "unknown_job": "job_id IS NOT NULL AND job_name IS NULL",
    "bad_start": "start_text IS NOT NULL AND start_time IS NULL",
    "bad_duration": "duration_text IS NOT NULL AND duration_seconds IS NULL",
}
IS_VALID = "size(reasons) = 0"

_START_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_DURATION_PATTERN = r"\A\d{1,9}\z"


def validate_records(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the job name, parsed start time and duration, and rejection ``reasons`` to records."""
    job_names = jobs.select("job_id", "job_name")
    parsed_df = lookup_join(
        records, job_names, ["job_id"], spread_by="record_id", how="left"
    ).selectExpr(
        "*",
        f"{_cast_if_matches('start_text', _START_PATTERN, 'timestamp')} AS start_time",
        f"{_cast_if_matches('duration_text', _DURATION_PATTERN, 'bigint')} AS duration_seconds",
    )
    return parsed_df.withColumn("reasons", violated_rules(VALIDATION_RULES))


def build_runs_from_records(
    validated_df: DataFrame, console_url: str = CONSOLE_URL
) -> DataFrame:
    """Build one row per run from its latest valid record, retaining the source ``record_id``."""
    valid_df = validated_df.filter(IS_VALID)
    return first_per_group(valid_df, ["run_id"], [F.desc("record_id")]).selectExpr(
        "run_id",
        "job_id",
        "job_name",
        "status",
        "start_time",
        "timestampadd(SECOND, duration_seconds, start_time) AS end_time",
        "duration_seconds",
        f"array_join(task_names, '{TASK_SEPARATOR}') AS tasks",
        "error_message",
        "triggered_by",
        f"concat({sql_string_literal(console_url)}, '#job/', job_id, '/run/', run_id) AS run_url",
        "record_id",
    )


def _cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    """Build a regex-guarded SQL cast, since a cast alone accepts whitespace and other formats."""
    return f"if({column} RLIKE {sql_string_literal(pattern)}, try_cast({column} AS {data_type}), NULL)"
