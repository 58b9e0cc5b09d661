"""DuckDB SQL equivalents of the queries in ``search``, using brute-force similarity search."""

from runlore.queries.indexing_sql import build_embedding_sql, usable

_RESULT_LIMIT = "least(coalesce(num_results, 4), 8)"

_VECTOR_SCORES = f"""(
SELECT *, round(list_cosine_similarity(embedding::DOUBLE[], query_embedding::DOUBLE[]), 6) AS score
FROM (FROM probe_searches WHERE {usable("query_embedding")}),
    (FROM kb_index WHERE {usable("embedding")}))"""


def build_text_scores_sql(chunks_relation: str) -> str:
    """Build a subquery that computes the similarity ``score`` of each chunk and probe text."""
    return f"""(
SELECT probe_id, num_results, c.* EXCLUDE (embedding),
    round(list_cosine_similarity(p.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) AS score
FROM (FROM {build_embedding_sql("probe_searches", "query_text")} WHERE list_sum(embedding) > 0) p,
    (FROM {build_embedding_sql(chunks_relation, "content")} WHERE list_sum(embedding) > 0) c)"""


SIMILARITY_SEARCH = f"""
SELECT probe_id,
    (row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, chunk_id))::INT AS rank,
    chunk_id, job_id, job_name, chunk_index, score,
    replace(left(content, 200), chr(10), ' ') AS preview
FROM {_VECTOR_SCORES} QUALIFY rank <= {_RESULT_LIMIT}"""

SEARCH_KNOWLEDGE_BASE = f"""
WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, chunk_id) AS rank
    FROM {build_text_scores_sql("kb_chunks")} QUALIFY rank <= {_RESULT_LIMIT}),
found AS (
    SELECT probe_id, list(chunk_id ORDER BY rank) AS ids, string_agg(
        format(E'### {{}} (job_id={{}}, chunk={{}}, score={{}})\\n{{}}', coalesce(job_name, 'N/A'),
            coalesce(job_id::VARCHAR, 'N/A'), coalesce(chunk_index::VARCHAR, 'N/A'),
            round(score::DECIMAL(7, 6), 3)::VARCHAR, content),
        E'\\n\\n---\\n\\n' ORDER BY rank) AS passages
    FROM hits GROUP BY probe_id)
SELECT probe_id, if({_RESULT_LIMIT} < 1, NULL, coalesce(ids, [])) AS chunk_ids,
    if({_RESULT_LIMIT} < 1, NULL,
        coalesce(passages, 'No relevant documentation found in the knowledge base.')) AS context
FROM probe_searches LEFT JOIN found USING (probe_id)"""

SEARCH_FAILING_JOBS = f"""
WITH failing AS (
    SELECT job_id, count(*) AS failed_runs FROM job_runs WHERE status = 'FAILED'
        AND start_time >= '2025-06-24 00:00:00Z' AND start_time < '2025-07-01 00:00:00Z'
    GROUP BY job_id),
best AS (
    FROM {_VECTOR_SCORES} JOIN failing USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY probe_id, job_id ORDER BY score DESC, chunk_id) = 1)
SELECT probe_id,
    (row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, job_id))::INT AS rank,
    job_id, chunk_id, score, failed_runs
FROM best QUALIFY rank <= 4"""
