"""DuckDB reference SQL for the ``documents`` queries."""

from runlore.queries.reports_sql import PAGE_FILE_NAME

IS_PAGE = "ends_with(file_name, '.md') AND file_name[1] NOT IN ('_', '.')"
JOB_ID_SUFFIX_PATTERN = r"'__([0-9]+)\.md$'"

EDITED_FILES = """(
SELECT file_name, content, edit_id
FROM (FROM kb_file_edits UNION ALL BY NAME FROM kb_files)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY edit_id DESC NULLS LAST) = 1)"""


def build_chunks_sql(relation: str, text_col: str) -> str:
    """Build a subquery that replaces ``text_col`` with ``chunk_index`` and ``content``."""
    return f"""(
SELECT * EXCLUDE ({text_col}, piece), piece.i::INT AS chunk_index, piece.content FROM (
    SELECT *, unnest([{{'i': i, 'content': trim(substr({text_col}, 700 * i + 1, 800), ' ')}}
        FOR i IN range((length({text_col}) + 699) // 700)]) AS piece FROM {relation})
WHERE piece.content != '')"""


def build_page_chunks_sql(files: str) -> str:
    """Build a subquery that chunks the pages in ``files``, identifying each by ``source_file``."""
    pages = f"(SELECT * RENAME (file_name AS source_file) FROM {files} WHERE {IS_PAGE})"
    return build_chunks_sql(pages, "content")


WRITE_AND_LIST_DOCUMENTS = f"""
SELECT file_name, strlen(coalesce(content, '')) AS size_bytes, coalesce(content, '') AS content
FROM kb_files WHERE {IS_PAGE}"""

AUDIT_DOCUMENT_FOLDER = f"""
WITH found AS (
    SELECT *, try_cast(regexp_extract(file_name, {JOB_ID_SUFFIX_PATTERN}, 1) AS BIGINT) AS job_id
    FROM kb_files WHERE {IS_PAGE}),
expected AS (SELECT job_id, {PAGE_FILE_NAME} AS name FROM jobs)
SELECT file_name, job_id, CASE
    WHEN job_id IS NULL THEN 'no_id'
    WHEN name IS NULL THEN 'unknown_job'
    WHEN name != file_name THEN 'misnamed'
    WHEN EXISTS (FROM job_runs r WHERE r.job_id = found.job_id AND start_time > modified_at)
        THEN 'outdated'
    ELSE 'current' END AS state
FROM found LEFT JOIN expected USING (job_id)
UNION ALL SELECT name, job_id, 'missing' FROM expected ANTI JOIN found ON name = file_name"""

CHUNK_LONG_DOCUMENTS = (
    f"SELECT doc_id, chunk_index, content FROM {build_chunks_sql('documents', 'text')}"
)

CHUNK_ON_NEWLINES = r"""
WITH RECURSIVE spans(file_name, span_start, span_end) AS (
    SELECT file_name, NULL::BIGINT, 100::BIGINT FROM kb_files WHERE content != ''
    UNION ALL
    SELECT file_name, span_end - 100, CASE
        WHEN span_end + 700 >= length(content) THEN length(content)
        ELSE span_end + 700
            - greatest(strpos(reverse(regexp_replace(
                substr(content, span_end + 541, 160), '[^\n]', 'x', 'g')), chr(10)) - 1, 0) END
    FROM spans JOIN kb_files USING (file_name)
    WHERE span_start IS NULL OR span_end < length(content)),
stripped AS (
    SELECT file_name, span_start::INT AS span_start, span_end::INT AS span_end,
        regexp_replace(substr(content, span_start + 1, span_end - span_start),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS content
    FROM spans JOIN kb_files USING (file_name))
SELECT file_name,
    (row_number() OVER (PARTITION BY file_name ORDER BY span_start) - 1)::INT AS chunk_index,
    span_start, span_end, content
FROM stripped WHERE content != ''"""

CHUNK_STATS = f"""
SELECT *, (20 * chunk_count + greatest(file_count, 1)) // (2 * greatest(file_count, 1)) / 10
    AS chunks_per_file
FROM (SELECT (SELECT count(*) FROM kb_files WHERE {IS_PAGE}) AS file_count,
    (SELECT count(*) FROM {build_page_chunks_sql("kb_files")}) AS chunk_count)"""

CHUNK_CHANGES = f"""
SELECT source_file, chunk_index,
    CASE WHEN was.content IS NULL THEN 'insert' WHEN now.content IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    was.content AS old_content, now.content AS new_content
FROM {build_page_chunks_sql("kb_files")} was
FULL JOIN {build_page_chunks_sql(EDITED_FILES)} now USING (source_file, chunk_index)
WHERE was.content IS DISTINCT FROM now.content"""
