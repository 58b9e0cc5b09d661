"""DuckDB reference SQL for the ``failures`` queries."""

_SIGNATURE = "regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g')"

FAILURE_RANKING = """
WITH errors AS (
    SELECT job_id, list(error_message ORDER BY n DESC, error_message)[:5] AS messages FROM (
        SELECT job_id, error_message, count(*) AS n FROM job_runs
        WHERE status = 'FAILED' AND length(error_message) > 0 GROUP BY ALL)
    GROUP BY job_id),
counts AS (
    SELECT job_id, count(*) AS total_runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
        failed_runs / total_runs AS failure_rate
    FROM job_runs GROUP BY job_id)
SELECT job_id, job_name, row_number() OVER (ORDER BY failure_rate DESC, job_id) AS rank,
    total_runs, failed_runs, failure_rate, coalesce(messages, []) AS common_errors
FROM jobs JOIN counts USING (job_id) LEFT JOIN errors USING (job_id)"""

MOST_FAILED_JOB = """
WITH failed AS (
    SELECT job_id, jobs.job_name, count(*) OVER (PARTITION BY job_id) AS failed_runs,
        coalesce(error_message, '') AS error_message
    FROM jobs JOIN job_runs USING (job_id) WHERE status = 'FAILED')
SELECT *, count(*) AS occurrences FROM failed
WHERE job_id = (SELECT job_id FROM failed ORDER BY failed_runs DESC, job_id LIMIT 1) GROUP BY ALL"""

RECENT_FAILURES = """
SELECT job_id, jobs.job_name, owner, count(*) AS failed_runs, max(start_time) AS last_failure,
    last(error_message ORDER BY start_time, run_id) AS last_error
FROM job_runs LEFT JOIN jobs USING (job_id)
WHERE status = 'FAILED'
    AND start_time >= '2025-06-24 00:00:00Z' AND start_time < '2025-07-01 00:00:00Z'
GROUP BY ALL"""

TASK_FAILURE_RATES = """
SELECT task, count(*) AS runs, count(DISTINCT job_id) AS job_count,
    count(*) FILTER (status = 'FAILED') AS failed_runs, failed_runs / runs AS failure_rate
FROM (SELECT DISTINCT run_id, job_id, status, unnest(string_split(tasks, ', ')) AS task
      FROM job_runs)
WHERE task != '' GROUP BY task"""

FAILURE_STREAKS = """
WITH judged AS (
    SELECT job_id, run_id, start_time, status != 'SUCCESS' AS bad,
        count(*) FILTER (status = 'SUCCESS') OVER later AS successes_to_come,
        min(start_time) FILTER (status = 'SUCCESS') OVER later AS recovered_at
    FROM job_runs WHERE start_time IS NOT NULL AND status IN ('SUCCESS', 'FAILED', 'TIMEDOUT')
    WINDOW later AS (PARTITION BY job_id ORDER BY start_time DESC, run_id DESC))
SELECT job_id, first(run_id ORDER BY start_time, run_id) AS first_run_id,
    min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS bad_runs,
    recovered_at, (epoch_us(recovered_at) - epoch_us(first_start)) // 1000000 AS recovery_seconds
FROM judged WHERE bad GROUP BY job_id, successes_to_come, recovered_at"""

ERROR_FREQUENCIES = """
SELECT job_id, error_message, status, count(*) AS occurrences FROM job_runs
WHERE length(error_message) > 0 GROUP BY ALL"""

TOP_ERRORS = f"""
SELECT job_id, (row_number() OVER (
    PARTITION BY job_id ORDER BY occurrences DESC, error_message, status))::INT AS rank,
    error_message, status, occurrences
FROM ({ERROR_FREQUENCIES}) QUALIFY rank <= 5"""

ERROR_SIGNATURES = f"""
SELECT {_SIGNATURE} AS signature, count(*) AS occurrences, count(DISTINCT job_id) AS job_count,
    count(DISTINCT error_message) AS variants, min(start_time) AS first_seen,
    max(start_time) AS last_seen, min(run_id) AS example_run_id
FROM job_runs WHERE length(error_message) > 0 GROUP BY 1"""

# Propagates the minimum label across shared keys until convergence; requires members(node, shared).
_CONNECTED_COMPONENTS_CTE = """
lowest(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM members
    UNION ALL
    SELECT m.node, min(offer.label)
    FROM (SELECT shared, min(label) AS label FROM lowest JOIN members USING (node) GROUP BY 1) offer
    JOIN members m USING (shared) JOIN recurring.lowest held ON held.node = m.node
    WHERE offer.label < held.label GROUP BY m.node)"""

ERROR_FAMILIES = f"""
WITH RECURSIVE signatures AS (SELECT *, string_split(signature, ' ') AS words
    FROM ({ERROR_SIGNATURES})),
members AS (
    SELECT signature AS node,
        unnest([[words[:i - 1], words[i + 1:]] FOR i IN generate_series(1, len(words))]) AS shared
    FROM signatures WHERE len(words) >= 4), {_CONNECTED_COMPONENTS_CTE}
SELECT signature, occurrences, coalesce(label, signature) AS family,
    count(*) OVER kin AS family_size, (sum(occurrences) OVER kin)::BIGINT AS family_occurrences
FROM signatures LEFT JOIN lowest ON node = signature
WINDOW kin AS (PARTITION BY coalesce(label, signature))"""

CO_FAILURE_GROUPS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT job_id AS node, (error_message, date_trunc('hour', start_time)) AS shared
    FROM job_runs WHERE status = 'FAILED' AND start_time IS NOT NULL AND length(error_message) > 0
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS job_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM lowest QUALIFY group_size > 1"""
