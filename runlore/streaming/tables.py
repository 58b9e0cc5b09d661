"""Change data capture streams for run records, file edits and the chunk feed.

These queries are stateless. Each stored row carries its revision and is replaced only by a newer
one, so the result is independent of arrival order, batch boundaries and replays.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runlore.plans.ingest import RunHistory
from runlore.plans.knowledge_base import PageChunks
from runlore.plans.vector_index import VectorIndex
from runlore.streaming.sink import start_merge_stream


def start_run_records_stream(
    history: RunHistory, records: DataFrame, jobs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep each run at the state of its newest valid record; invalid records are passed over."""
    return start_merge_stream(
        history.table, records, lambda batch, _: history.apply(batch, jobs), every
    )


def start_file_edits_stream(
    chunks: PageChunks,
    edits: DataFrame,
    index: VectorIndex | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each page's latest save or deletion to the chunk table and its optional index."""
    return start_merge_stream(
        chunks.table, edits, lambda batch, _: chunks.apply(batch, index), every
    )


def start_chunk_feed_stream(
    index: VectorIndex, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply the latest change for each chunk to the vector index."""
    return start_merge_stream(
        index.table, feed, lambda batch, _: index.apply_feed(batch), every
    )
