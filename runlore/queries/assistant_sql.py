"""DuckDB reference SQL for the ``assistant`` queries that can be expressed in SQL."""

LAST_USER_MESSAGE = """
SELECT conv_id, turn, nullif(text, '') AS question
FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN (
    FROM conversations WHERE role = 'user' QUALIFY 1 = row_number() OVER (
        PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, text DESC NULLS LAST)) USING (conv_id)
"""
