"""Vector search queries over the knowledge base."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlore.functions.display import preview
from runlore.operators import retrieval
from runlore.operators.cells import CellIndex
from runlore.operators.word_pieces import build_word_piece_embedder
from runlore.plans.vector_index import VectorIndex
from runlore.queries import DEFAULT_AS_OF, STORED_DIMENSIONS
from runlore.session import new_temp_path
from runlore.sources.tables import read_table, read_tables


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact nearest chunks to each probe query's embedding, with content previews."""
    index, probes = read_tables(spark, data_dir, "kb_index", "probe_searches")
    hits = retrieval.search_by_vector(index, probes, "probe_id", STORED_DIMENSIONS)
    chunk_columns = ["chunk_id", "job_id", "job_name", "chunk_index"]
    return hits.select(
        "probe_id", "rank", *chunk_columns, "score", preview("content").alias("preview")
    )


def search_clustered_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a clustered index and search only the cells nearest to each probe query."""
    index, probes = read_tables(spark, data_dir, "kb_index", "probe_searches")
    cell_index = _build_cell_index(index).save(new_temp_path(spark))
    hits = retrieval.search_by_vector(cell_index, probes, "probe_id", STORED_DIMENSIONS)
    return hits.select("probe_id", "rank", "chunk_id", "job_id", "cell", "score")


def approximate_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate nearest neighbors for all logged searches without scoring every pair."""
    index, searches = read_tables(spark, data_dir, "kb_index", "search_requests")
    hits = retrieval.search_by_vector(
        _build_cell_index(index), searches, "search_id", STORED_DIMENSIONS
    )
    return hits.select("search_id", "rank", "chunk_id", "job_id", "score")


def search_synced_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index chunks with the supplied model, apply the change feed, and run all logged searches."""
    table_names = "kb_chunks", "chunk_feed", "text_model", "search_requests"
    chunks, feed, model, searches = read_tables(spark, data_dir, *table_names)
    index = VectorIndex(spark, new_temp_path(spark), build_word_piece_embedder(model))
    index.build(chunks)
    index.sync_from_feed(feed)
    chunk_columns = "chunk_id", "job_id", "job_name", "chunk_index", "content"
    synced_index = index.open().select(*chunk_columns)
    hits = retrieval.search_by_text(synced_index, searches, "search_id", index.embedder)
    return hits.select("search_id", "rank", *chunk_columns, "score")


def search_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top chunks for each probe query's text, formatted as Markdown context."""
    chunks, probes = read_tables(spark, data_dir, "kb_chunks", "probe_searches")
    return retrieval.search_contexts(retrieval.as_index(chunks), probes, "probe_id")


def search_failing_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each probe query's top matches among jobs that failed in the week before ``as_of``."""
    index, probes, runs = read_tables(
        spark, data_dir, "kb_index", "probe_searches", "job_runs"
    )
    return retrieval.search_failing_jobs(
        index, probes, "probe_id", STORED_DIMENSIONS, runs, as_of
    )


def job_findability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's hit rate on searches that name it, to identify weak documentation."""
    index, searches, jobs = read_tables(
        spark, data_dir, "kb_index", "search_requests", "jobs"
    )
    return retrieval.job_findability(
        _build_cell_index(index), searches, jobs, STORED_DIMENSIONS
    )


def related_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four jobs with the most similar pages for each documented job."""
    return retrieval.related_jobs(
        read_table(spark, data_dir, "kb_index"), STORED_DIMENSIONS
    )


def _build_cell_index(index: DataFrame) -> CellIndex:
    return CellIndex.build(
        index.select("chunk_id", "job_id", "embedding"), STORED_DIMENSIONS
    )
