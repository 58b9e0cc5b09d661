"""DuckDB SQL equivalents of the queries in ``runs``."""

RANKED_RUNS = """(
SELECT *, row_number() OVER (
    PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS place
FROM job_runs)"""

_DISPLAY_COLUMNS = """run_id, status, strftime(start_time, '%Y-%m-%d %H:%M') AS start_time,
    strftime(end_time, '%Y-%m-%d %H:%M') AS end_time, duration_seconds, triggered_by, tasks,
    coalesce(error_message, '') AS error_message, run_url"""

_RATE_AND_DURATIONS = """
    round(count(*) FILTER (status = 'SUCCESS') / nullif(count(run_id), 0) * 100, 1)
        AS success_rate_pct,
    round(avg(duration_seconds)) AS avg_duration_sec,
    min(duration_seconds) AS min_duration_sec, max(duration_seconds) AS max_duration_sec"""

_TAG_ENTRIES = """(
SELECT job_id, tag.key AS tag_key, tag.id AS place, tag.type, tag.value ->> '$' AS tag_value
FROM jobs, json_each(if(json_valid(tags) AND regexp_matches(tags, '^\\s*[{]'), tags, '{}')) tag)"""

LATEST_RUN = f"""
SELECT job_id, run_id AS last_run_id, status AS last_run_status, start_time AS last_run_start,
    duration_seconds AS last_run_duration_sec, tasks AS last_run_tasks,
    triggered_by AS last_run_triggered_by, run_url AS last_run_url
FROM {RANKED_RUNS} WHERE place = 1"""

JOB_STATS = f"""
SELECT * EXCLUDE (last_run_id) FROM jobs JOIN (
    SELECT job_id, count(run_id) AS total_runs,
        count(*) FILTER (status = 'SUCCESS') AS success_count,
        count(*) FILTER (status = 'FAILED') AS failed_count,
        count(*) FILTER (status = 'TIMEDOUT') AS timeout_count,
        count(*) FILTER (status = 'CANCELLED') AS cancelled_count, {_RATE_AND_DURATIONS}
    FROM jobs LEFT JOIN job_runs USING (job_id) GROUP BY job_id) USING (job_id)
LEFT JOIN ({LATEST_RUN}) USING (job_id)"""

PREVIEW = f"""
SELECT job_id, job_name, total_runs, success_count, failed_count, success_rate_pct
FROM ({JOB_STATS}) ORDER BY job_id LIMIT 5"""

JOB_OVERVIEW = f"""
SELECT job_id, job_name, job_type, total_runs, success_count AS success, failed_count AS failed,
    timeout_count AS timed_out, cancelled_count AS cancelled, avg_duration_sec,
    last_run_start AS last_run
FROM ({JOB_STATS}) ORDER BY job_id"""

TOTAL_RUNS = "SELECT count(*) AS total_runs FROM job_runs"

RECENT_RUNS = f"""
SELECT job_id, place::INT AS rank, {_DISPLAY_COLUMNS} FROM {RANKED_RUNS} WHERE place <= 10"""

JOB_RUN_HISTORY = f"""
SELECT job_id, place AS position, {_DISPLAY_COLUMNS} FROM {RANKED_RUNS}
WHERE job_id = (SELECT job_id FROM job_runs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

JOBS_WITH_RUNS = """
SELECT job_id, run_id, jobs.job_name, job_type, owner, cluster_type, status, start_time,
    duration_seconds, triggered_by
FROM jobs LEFT JOIN job_runs USING (job_id)"""

JOB_TAGS = f"""
SELECT job_id, tag_key,
    (row_number() OVER (PARTITION BY job_id ORDER BY min(place)))::INT AS position,
    last(tag_value ORDER BY place) AS tag_value
FROM {_TAG_ENTRIES} GROUP BY job_id, tag_key"""

JOB_TYPE_SUMMARY = f"""
SELECT job_id, jobs.job_name, owner, count(run_id) AS recent_runs,
    count(*) FILTER (status = 'SUCCESS') AS success_count,
    count(*) FILTER (status = 'FAILED') AS failed_count, {_RATE_AND_DURATIONS}
FROM jobs LEFT JOIN (FROM {RANKED_RUNS} WHERE place <= 10) USING (job_id)
WHERE job_type = 'ML' GROUP BY ALL"""

LONGEST_JOB_TASKS = """
SELECT job_id, jobs.job_name, avg(duration_seconds) AS avg_duration_sec,
    list_sort([t FOR t IN list_distinct(flatten(list(string_split(coalesce(tasks, ''), ', '))))
        IF t != '']) AS tasks
FROM jobs JOIN job_runs USING (job_id) GROUP BY 1, 2 HAVING avg_duration_sec IS NOT NULL
ORDER BY avg_duration_sec DESC, job_id LIMIT 1"""

LONGEST_RUNS = """
SELECT (row_number() OVER (ORDER BY duration_seconds DESC, run_id))::INT AS rank, run_id, job_id,
    job_runs.job_name, owner, status, start_time, duration_seconds
FROM job_runs LEFT JOIN jobs USING (job_id) WHERE duration_seconds IS NOT NULL QUALIFY rank <= 50"""

DORMANT_JOBS = """
SELECT job_id, jobs.job_name, owner, schedule_cron, max(start_time) AS last_start,
    ((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(last_start)) // 86400000000)::INT AS idle_days
FROM jobs LEFT JOIN (FROM job_runs WHERE start_time < '2025-07-01 00:00:00Z') USING (job_id)
GROUP BY 1, 2, 3, 4 HAVING last_start IS NULL OR last_start < '2025-06-01 00:00:00Z'"""

OWNER_SCORECARD = f"""
SELECT coalesce(nullif(lower(trim(owner, ' ')), ''), 'unowned') AS owner, count(*) AS job_count,
    sum(total_runs)::BIGINT AS total_runs, sum(failed_count)::BIGINT AS failed_runs,
    count(*) FILTER (last_run_status IN ('FAILED', 'TIMEDOUT')) AS broken_jobs,
    first(job_id ORDER BY failed_count DESC, job_id) FILTER (failed_count > 0) AS worst_job_id
FROM ({JOB_STATS}) GROUP BY 1"""

TEAM_RUNTIME = f"""
WITH teams AS (
    SELECT job_id, last(if(type = 'VARCHAR', tag_value, NULL) ORDER BY place) AS team
    FROM {_TAG_ENTRIES} WHERE tag_key = 'team' GROUP BY job_id)
SELECT *, total_seconds / sum(total_seconds) OVER (PARTITION BY month_start) AS month_share FROM (
    SELECT coalesce(team, 'untagged') AS team, date_trunc('month', start_time)::DATE AS month_start,
        count(*) AS runs, sum(duration_seconds)::BIGINT AS total_seconds,
        coalesce(sum(duration_seconds) FILTER (status != 'SUCCESS'), 0)::BIGINT AS lost_seconds
    FROM job_runs LEFT JOIN teams USING (job_id)
    WHERE start_time IS NOT NULL AND duration_seconds > 0 GROUP BY 1, 2)"""

DAILY_RUN_HEALTH = """
SELECT *, successes / runs AS success_rate,
    sum(successes) OVER week / sum(runs) OVER week AS success_rate_7d
FROM (
    SELECT job_type, start_time::DATE AS run_date, count(*) AS runs,
        count(*) FILTER (status = 'SUCCESS') AS successes,
        count(*) FILTER (status = 'FAILED') AS failures,
        count(*) FILTER (status = 'TIMEDOUT') AS timeouts
    FROM job_runs JOIN jobs USING (job_id) WHERE start_time IS NOT NULL GROUP BY ALL)
WINDOW week AS (
    PARTITION BY job_type ORDER BY run_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

PEAK_CONCURRENCY = """
WITH steps AS (
    SELECT coalesce(cluster_type, 'unknown') AS cluster_type,
        unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS step
    FROM job_runs LEFT JOIN jobs USING (job_id) WHERE end_time > start_time),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY cluster_type ORDER BY moment) AS active FROM steps)
SELECT cluster_type, moment::DATE AS run_date, count(*) AS started_runs,
    max(active)::BIGINT AS peak_runs, first(moment ORDER BY active DESC, moment) AS peak_time
FROM levels WHERE step = 1 GROUP BY ALL"""

DURATION_REGRESSIONS = """
SELECT job_id, count(*) - 10 AS earlier_runs,
    median(duration_seconds::DOUBLE) FILTER (place <= 10) AS recent_median_sec,
    median(duration_seconds::DOUBLE) FILTER (place > 10) AS earlier_median_sec,
    recent_median_sec / earlier_median_sec AS ratio, ratio >= 1.5 AS slower
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC, run_id DESC) AS place
    FROM job_runs WHERE status = 'SUCCESS' AND start_time IS NOT NULL AND duration_seconds > 0)
GROUP BY job_id HAVING count(*) >= 20"""

AUDIT_RUN_HISTORY = """
SELECT run_id, problem, job_id FROM (
    SELECT run_id, job_id, unnest([
        if(jobs.job_name IS NULL, 'unknown_job', NULL),
        if(jobs.job_name != job_runs.job_name, 'name_differs', NULL),
        if(status NOT IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELLED'), 'unknown_status', NULL),
        if(epoch(start_time) + epoch(end_time) + duration_seconds IS NULL, 'missing_time', NULL),
        if(duration_seconds < 0, 'negative_duration', NULL),
        if(end_time != start_time + to_seconds(duration_seconds), 'end_differs', NULL),
        if(status = 'SUCCESS' AND length(error_message) > 0, 'error_on_success', NULL),
        if(status IN ('FAILED', 'TIMEDOUT', 'CANCELLED') AND coalesce(error_message, '') = '',
            'missing_error', NULL)]) AS problem
    FROM job_runs LEFT JOIN jobs USING (job_id))
WHERE problem IS NOT NULL"""
