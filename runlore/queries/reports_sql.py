"""DuckDB reference SQL for the ``reports`` queries."""

from runlore.queries.failures_sql import TOP_ERRORS
from runlore.queries.runs_sql import JOB_STATS, JOB_TAGS, RANKED_RUNS


def _format_value(value: str) -> str:
    return f"coalesce(({value})::VARCHAR, 'N/A')"


def _format_code(value: str) -> str:
    return f"'`' || {_format_value(value)} || '`'"


def _format_timestamp(timestamp: str, tz_suffix: str = "") -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M{tz_suffix}')"


def _format_duration(seconds: str) -> str:
    hours = f"floor({seconds} / 3600)::BIGINT"
    remainder = f"({seconds}::BIGINT - {hours} * 3600)"
    formatted = (
        f"format('{{}}h {{}}m {{}}s', {hours}, {remainder} // 60, {remainder} % 60)"
    )
    return f"regexp_replace({formatted}, '^0h (0m )?', '')"


def _format_status(status: str) -> str:
    return f"""CASE {status} WHEN 'SUCCESS' THEN '✅' WHEN 'FAILED' THEN '❌'
        WHEN 'TIMEDOUT' THEN '⏱️' WHEN 'CANCELLED' THEN '🚫' ELSE '❓' END
        || ' ' || {_format_value(status)}"""


def _format_row(*cells: str) -> str:
    return f"'| ' || concat_ws(' | ', {', '.join(map(_format_value, cells))}) || ' |'"


def _join_lines(*lines: str) -> str:
    return f"concat_ws(chr(10), {', '.join(lines)})"


def _format_header(*titles: str) -> str:
    separator = "|".join("-" * (len(title) + 2) for title in titles)
    return _join_lines(
        _format_row(*(f"'{title}'" for title in titles)), f"'|{separator}|'"
    )


def _format_key_value_section(
    heading: str, key_title: str, width: int, fields: dict[str, str]
) -> str:
    rows = [
        _format_row(
            f"'{label}' || repeat(' ', {width} - length_grapheme('{label}'))", value
        )
        for label, value in fields.items()
    ]
    return _join_lines(
        f"'## {heading}'", "''", _format_header(key_title.ljust(width), "Value"), *rows
    )


_JOB_METADATA_LINE = f"""format('> **Job ID:** {{}}  |  **Type:** {{}}  |  **Owner:** {{}}',
    job_id, job_type, {_format_value("owner")})"""
_TITLE = _join_lines(
    "'# ' || job_name",
    "''",
    _JOB_METADATA_LINE,
    "''",
    "'## Overview'",
    "''",
    _format_value("description"),
)
REPORT_TITLE_SECTION = f"SELECT job_id, {_TITLE} AS section FROM jobs"

_CONFIGURATION_FIELDS = {
    "Job ID": _format_code("job_id"),
    "Job Name": _format_code("job_name"),
    "Job Type": "job_type",
    "Owner": "owner",
    "Cluster Type": "cluster_type",
    "Schedule (cron)": _format_code("schedule_cron"),
    "Tags": "coalesce(listed, '—')",
    "Created At": _format_timestamp("created_at", " UTC"),
}
REPORT_CONFIGURATION_SECTION = f"""
SELECT job_id, {_format_key_value_section("Configuration", "Property", 15, _CONFIGURATION_FIELDS)} AS section
FROM jobs LEFT JOIN (
    SELECT job_id, string_agg(
        '`' || tag_key || ':' || coalesce(tag_value, 'null') || '`', ', ' ORDER BY position) listed
    FROM ({JOB_TAGS}) GROUP BY job_id) USING (job_id)"""

_STATISTICS_FIELDS = {
    "Total Runs": "total_runs",
    "✅ Success": "success_count",
    "❌ Failed": "failed_count",
    "⏱️ Timed Out": "timeout_count",
    "🚫 Cancelled": "cancelled_count",
    "Success Rate": "format('**{:.1f}%**', success_rate_pct)",
    "Avg Duration": _format_duration("avg_duration_sec"),
    "Min Duration": _format_duration("min_duration_sec"),
    "Max Duration": _format_duration("max_duration_sec"),
}
REPORT_STATISTICS_SECTION = f"""
SELECT job_id, {_format_key_value_section("Run Statistics", "Metric", 16, _STATISTICS_FIELDS)} AS section
FROM ({JOB_STATS})"""

_LAST_RUN_FIELDS = {
    "Status": _format_status("last_run_status"),
    "Start Time": _format_timestamp("last_run_start", " UTC"),
    "Duration": _format_duration("last_run_duration_sec"),
    "Tasks": "nullif(last_run_tasks, '')",
    "Triggered By": "nullif(last_run_triggered_by, '')",
    "Run URL": "nullif(last_run_url, '')",
}
REPORT_LAST_RUN_SECTION = f"""
SELECT job_id, {_format_key_value_section("Last Run", "Property", 12, _LAST_RUN_FIELDS)} AS section FROM ({JOB_STATS})"""

_RUN_CELLS = {
    "Run ID": "run_id",
    "Status": _format_status("status"),
    "Start Time": _format_timestamp("start_time"),
    "End Time": _format_timestamp("end_time"),
    "Duration": _format_duration("duration_seconds"),
    "Triggered By": "triggered_by",
    "Tasks": "tasks",
}
REPORT_RECENT_RUNS_SECTION = f"""
SELECT job_id, concat_ws(chr(10),
    '## Recent Runs (last ' || count(run_id) || ')', '', {_format_header(*_RUN_CELLS)},
    string_agg({_format_row(*_RUN_CELLS.values())}, chr(10) ORDER BY place) FILTER (place > 0)) AS section
FROM jobs LEFT JOIN (FROM {RANKED_RUNS} WHERE place <= 10) USING (job_id) GROUP BY job_id"""

_ERROR_CELLS = {
    "#": "rank",
    "Status": _format_status("status"),
    "Occurrences": "occurrences",
    "Error Message": _format_code(r"left(replace(error_message, '|', '\|'), 120)"),
}
REPORT_ERRORS_SECTION = f"""
SELECT job_id, concat_ws(chr(10), '## Top Error Messages', '', {_format_header(*_ERROR_CELLS)},
    string_agg({_format_row(*_ERROR_CELLS.values())}, chr(10) ORDER BY rank)) AS section
FROM jobs JOIN ({TOP_ERRORS}) USING (job_id) GROUP BY job_id"""

PAGE_FILE_NAME = (
    "replace(replace(lower(job_name), ' ', '_'), '/', '-') || '__' || job_id || '.md'"
)

_FOOTER = _join_lines(
    "'---'",
    "'*Generated: 2025-07-01 00:00 UTC*'",
    "'*Source tables: `jobs`, `job_runs`*'",
)
PUBLISH_JOB_REPORTS = f"""
SELECT job_id, {PAGE_FILE_NAME} AS file_name,
    strlen(file_name) <= 255 AND NOT contains(file_name, chr(0)) AS written, total_runs,
    least(total_runs, 10)::INT AS recent_rows, coalesce(listed_errors, 0)::INT AS error_rows,
    concat_ws(repeat(chr(10), 2), title.section, settings.section, figures.section,
        newest.section, recent.section, errors.section, {_FOOTER}) AS content
FROM ({JOB_STATS})
JOIN ({REPORT_TITLE_SECTION}) title USING (job_id)
JOIN ({REPORT_CONFIGURATION_SECTION}) settings USING (job_id)
JOIN ({REPORT_STATISTICS_SECTION}) figures USING (job_id)
JOIN ({REPORT_LAST_RUN_SECTION}) newest USING (job_id)
JOIN ({REPORT_RECENT_RUNS_SECTION}) recent USING (job_id)
LEFT JOIN ({REPORT_ERRORS_SECTION}) errors USING (job_id)
LEFT JOIN (SELECT job_id, count(*) AS listed_errors FROM ({TOP_ERRORS}) GROUP BY 1) USING (job_id)
"""

_JOB_CELLS = [
    rf"regexp_replace(replace({column}::VARCHAR, '|', '\|'), '[\r\n]', ' ', 'g')"
    for column in ("job_id", "job_name", "description")
]
MARKDOWN_TABLES = f"""
SELECT owner, count(*) AS job_count, concat_ws(chr(10),
    '| job_id | job_name | description |', '|---|---|---|',
    array_to_string(list({_format_row(*_JOB_CELLS)} ORDER BY job_id)[:50], chr(10))) AS markdown
FROM jobs WHERE owner IS NOT NULL GROUP BY owner"""
