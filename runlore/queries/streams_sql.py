"""DuckDB SQL queries that reproduce the final results of ``streams``."""

from runlore.queries.documents_sql import EDITED_FILES, build_page_chunks_sql
from runlore.queries.endpoint_sql import REQUESTS
from runlore.queries.indexing_sql import SYNC_VECTOR_INDEX
from runlore.queries.ingest_sql import LOAD_JOB_RUNS
from runlore.queries.runs_sql import LATEST_RUN

STREAM_RUN_INGEST = LOAD_JOB_RUNS

STREAM_CHUNK_TABLE = f"""
SELECT source_file, chunk_index, content, edit_id FROM {build_page_chunks_sql(EDITED_FILES)}"""

STREAM_VECTOR_INDEX = f"SELECT * EXCLUDE (commit_version) FROM ({SYNC_VECTOR_INDEX})"

STREAM_JOB_STATS = f"""
SELECT job_id, count(*) AS total_runs, count(*) FILTER (status = 'SUCCESS') AS success_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    count(*) FILTER (status = 'TIMEDOUT') AS timeout_count,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    round(avg(duration_seconds)) AS avg_duration_sec, min(duration_seconds) AS min_duration_sec,
    max(duration_seconds) AS max_duration_sec, last_run_id, last_run_status, last_run_start
FROM job_runs JOIN ({LATEST_RUN}) USING (job_id) GROUP BY ALL"""

STREAM_FAILURE_ALERTS = """
SELECT job_id, start_time::DATE AS run_date, owner, count(*) AS bad_runs,
    list(start_time ORDER BY start_time)[3] AS third_start
FROM job_runs LEFT JOIN jobs USING (job_id)
WHERE start_time IS NOT NULL AND status IN ('FAILED', 'TIMEDOUT')
GROUP BY ALL HAVING count(*) >= 3"""

STREAM_HOURLY_REQUESTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, request_time) AS hour, count(request_id) AS requests,
    mean(execution_duration_ms) AS avg_latency_ms, max(execution_duration_ms) AS max_latency_ms
FROM {REQUESTS} WHERE request_time IS NOT NULL GROUP BY ALL"""
