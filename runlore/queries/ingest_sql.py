"""DuckDB reference SQL for the ``ingest`` queries."""

_VALIDATED_RECORDS = """(
SELECT *, [reason FOR reason IN [
    if(run_id IS NULL, 'no_run_id', NULL),
    if(job_id IS NULL, 'no_job_id', NULL),
    if(status IS NULL, 'no_status', NULL),
    if(job_id IS NOT NULL AND job_name IS NULL, 'unknown_job', NULL),
    if(start_text IS DISTINCT FROM strftime(parsed, '%Y-%m-%dT%H:%M:%SZ'), 'bad_start', NULL),
    if(NOT regexp_full_match(duration_text, '[0-9]{1,9}'), 'bad_duration', NULL)
    ] IF reason IS NOT NULL] AS reasons
FROM (SELECT DISTINCT *, try_strptime(start_text, '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM run_records)
LEFT JOIN (SELECT job_id, job_name FROM jobs) USING (job_id))"""

LOAD_JOBS = """
SELECT * REPLACE (
    coalesce(tags, json_object('env', 'production', 'team', lower(job_type))::VARCHAR) AS tags)
FROM jobs"""

LOAD_JOB_RUNS = f"""
SELECT run_id, job_id, job_name, status, parsed AT TIME ZONE 'UTC' AS start_time,
    (parsed + to_seconds(duration_text::BIGINT)) AT TIME ZONE 'UTC' AS end_time,
    duration_text::BIGINT AS duration_seconds,
    if(task_names IS NULL, NULL, coalesce(array_to_string(task_names, ', '), '')) AS tasks,
    error_message, triggered_by,
    format('https://console.example/#job/{{}}/run/{{}}', job_id, run_id) AS run_url
FROM {_VALIDATED_RECORDS} WHERE len(reasons) = 0
QUALIFY record_id = max(record_id) OVER (PARTITION BY run_id)"""

QUARANTINE_RUN_RECORDS = f"""
SELECT record_id, run_id, job_id, status, start_text, duration_text, reasons
FROM {_VALIDATED_RECORDS} WHERE len(reasons) > 0"""

UPSERT_JOB_RUNS = f"""
WITH arrived AS ({LOAD_JOB_RUNS})
SELECT *, if(run_id IN (SELECT run_id FROM job_runs), 'updated', 'inserted') AS merge_action
FROM arrived
UNION ALL SELECT *, 'kept' FROM job_runs ANTI JOIN arrived USING (run_id)"""
