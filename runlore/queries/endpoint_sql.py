"""DuckDB reference SQL for the ``endpoint`` queries."""

REQUESTS = """(
SELECT *, nullif([m.content FOR m IN messages IF m.role = 'user'][-1], '') AS question
FROM (SELECT DISTINCT * FROM request_log))"""

HOURLY_REQUESTS = """
SELECT time_bucket(INTERVAL 1 HOUR, request_time) AS hour, count(request_id) AS requests,
    mean(execution_duration_ms) AS avg_latency_ms
FROM request_log GROUP BY ALL ORDER BY hour DESC NULLS LAST LIMIT 24"""

MODEL_VERSION_HEALTH = f"""
SELECT model_version, count(*) AS requests, min(request_time) AS first_request,
    max(request_time) AS last_request,
    count(*) FILTER (status_code = 200 AND response != '') AS answered,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code // 100 = 5) AS server_errors,
    avg(execution_duration_ms) FILTER (status_code = 200 AND response != '') AS avg_latency_ms
FROM {REQUESTS} GROUP BY model_version"""

FREQUENT_QUESTIONS = rf"""
SELECT (row_number() OVER (ORDER BY requests DESC, question))::INT AS rank, * FROM (
    SELECT trim(regexp_replace(lower(question), '[ \t\r\n]+', ' ', 'g'), ' ') AS question,
        count(*) AS requests, avg(execution_duration_ms) AS avg_latency_ms
    FROM {REQUESTS} GROUP BY 1)
WHERE question != '' QUALIFY rank <= 50"""

JOB_MENTIONS = rf"""
SELECT job_id, job_name, count(DISTINCT request_id) AS requests, max(request_time) AS last_asked,
    (SELECT count(*) FROM job_runs r WHERE r.job_id = jobs.job_id AND status = 'FAILED')
        AS failed_runs
FROM jobs JOIN (
    SELECT *, unnest(regexp_extract_all(lower(question), '[\pL\pN_]+')) AS word FROM {REQUESTS}
) ON word = lower(job_name)
GROUP BY job_id, job_name"""
