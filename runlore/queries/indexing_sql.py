"""DuckDB reference SQL for the ``indexing`` queries."""

from runlore.queries.documents_sql import EDITED_FILES, build_page_chunks_sql


def build_embedding_sql(relation: str, text_col: str) -> str:
    """Build a subquery that adds the hashed term frequencies of ``text_col`` as ``embedding``."""
    tokens = rf"regexp_extract_all(lower(coalesce({text_col}, '')), '[\pL\pN]+')"
    return f"""(
SELECT * EXCLUDE (counts), [coalesce(counts[b], 0)::FLOAT FOR b IN range(256)] AS embedding FROM (
    SELECT *, list_histogram([('0x' || md5(w)[7:8])::BIGINT FOR w IN {tokens}]) AS counts
    FROM {relation}))"""


def usable(vector: str) -> str:
    """Build a predicate that checks that a vector has 64 finite elements, not all zero."""
    return f"""coalesce(len({vector}) = 64 AND len([x FOR x IN {vector} IF isfinite(x)]) = 64
        AND len([x FOR x IN {vector} IF x != 0]) > 0, false)"""


_INDEX_COLUMNS = "chunk_id, job_id, job_name, chunk_index, content, embedding"

_CHANGED_CHUNKS = """(
FROM (
    FROM (FROM kb_chunks UNION ALL BY NAME
          FROM chunk_feed WHERE change_type IN ('delete', 'insert', 'update_postimage'))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY chunk_id ORDER BY commit_version DESC NULLS LAST, change_type DESC))
WHERE change_type IS DISTINCT FROM 'delete')"""

BUILD_VECTOR_INDEX = (
    f"SELECT {_INDEX_COLUMNS} FROM {build_embedding_sql('kb_chunks', 'content')}"
)

SYNC_VECTOR_INDEX = f"SELECT {_INDEX_COLUMNS}, commit_version FROM {build_embedding_sql(_CHANGED_CHUNKS, 'content')}"

REINDEX_EDITED_FILES = f"""
SELECT source_file, chunk_index, now.content, embedding,
    was.content IS DISTINCT FROM now.content AS changed
FROM {build_embedding_sql(build_page_chunks_sql(EDITED_FILES), "content")} now
LEFT JOIN {build_page_chunks_sql("kb_files")} was USING (source_file, chunk_index)"""

INDEX_STATUS = f"""
SELECT count(c.chunk_id) AS chunk_rows, count(i.chunk_id) AS indexed_rows,
    count(*) - indexed_rows AS missing, count(*) - chunk_rows AS orphaned,
    count(*) FILTER (c.chunk_id = i.chunk_id AND c.content IS DISTINCT FROM i.content) AS stale,
    count(i.chunk_id) FILTER (NOT {usable("embedding")}) AS unusable,
    indexed_rows > 0 AS ready, missing = 0 AND orphaned = 0 AND stale = 0 AS is_current
FROM kb_chunks c FULL JOIN kb_index i ON c.chunk_id = i.chunk_id"""

INDEX_REPAIR_FEED = """
SELECT coalesce(c.chunk_id, i.chunk_id) AS chunk_id, CASE WHEN c.chunk_id IS NULL THEN 'delete'
        WHEN i.chunk_id IS NULL THEN 'insert' ELSE 'update_postimage' END AS change_type,
    c.* EXCLUDE (chunk_id), 1::BIGINT AS commit_version
FROM kb_chunks c FULL JOIN kb_index i ON c.chunk_id = i.chunk_id
WHERE (c.chunk_id, c.job_id, c.job_name, c.chunk_index, c.content)
    IS DISTINCT FROM (i.chunk_id, i.job_id, i.job_name, i.chunk_index, i.content)"""
