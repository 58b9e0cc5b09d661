"""Predefined queries that take a SparkSession and a Parquet data directory and return a DataFrame.

Queries that write data use a new workspace in the cluster's shared directory. Each module's
``<module>_sql`` counterpart holds the DuckDB reference SQL that tests compare results against.
"""

from datetime import UTC, datetime

# Default reference timestamp for time-dependent queries.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
# Embedding dimension of the vectors in kb_index and the search log.
STORED_DIMENSIONS = 64
