"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
"""

NEAREST_VECTORS = """
WITH components AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS place
    FROM embeddings
), steps AS (
    SELECT vec_id, place, floor(64 * x) AS step
    FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.step * c.step)::BIGINT AS score
    FROM steps q JOIN steps c ON q.place = c.place AND q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_COPIES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.size + y.size - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
