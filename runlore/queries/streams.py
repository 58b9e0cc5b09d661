"""Streaming queries that each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from runlore import schemas
from runlore.plans.ingest import RunHistory
from runlore.plans.knowledge_base import PageChunks
from runlore.plans.vector_index import VectorIndex
from runlore.session import new_temp_path
from runlore.sources.tables import read_table, stream_table
from runlore.streaming.monitors import (
    FailureAlerts,
    StreamingHourlyRequests,
    StreamingJobStats,
)
from runlore.streaming.tables import (
    start_chunk_feed_stream,
    start_file_edits_stream,
    start_run_records_stream,
)


def stream_run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming run records into a table that holds each run's latest state."""
    history = RunHistory(spark, new_temp_path(spark))
    jobs = read_table(spark, data_dir, "jobs")
    records = stream_table(spark, data_dir, "run_records")
    start_run_records_stream(history, records, jobs).awaitTermination()
    return history.read().select(schemas.JOB_RUNS.names)


def stream_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the chunk table from a stream of file edits and deletions."""
    chunk_table = PageChunks(spark, new_temp_path(spark))
    chunk_table.start_from(read_table(spark, data_dir, "kb_files"))
    start_file_edits_stream(
        chunk_table, stream_table(spark, data_dir, "kb_file_edits")
    ).awaitTermination()
    return chunk_table.read().select("source_file", "chunk_index", "content", "edit_id")


def stream_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the vector index from the chunk table's change feed."""
    index = VectorIndex(spark, new_temp_path(spark))
    index.build_if_absent(read_table(spark, data_dir, "kb_chunks"))
    start_chunk_feed_stream(
        index, stream_table(spark, data_dir, "chunk_feed")
    ).awaitTermination()
    return index.read().select(schemas.INDEX.names)


def stream_job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each job's run counts, durations and latest status."""
    stats = StreamingJobStats(spark, new_temp_path(spark))
    stats.follow(stream_table(spark, data_dir, "job_runs")).awaitTermination()
    return stats.read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per job and day with at least three failed or timed-out runs."""
    alerts = FailureAlerts(spark, new_temp_path(spark))
    jobs = read_table(spark, data_dir, "jobs")
    alerts.follow(stream_table(spark, data_dir, "job_runs"), jobs).awaitTermination()
    return alerts.read()


def stream_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly counts and latency over the deduplicated request stream."""
    hourly_stats = StreamingHourlyRequests(spark, new_temp_path(spark))
    hourly_stats.follow(stream_table(spark, data_dir, "request_log")).awaitTermination()
    return hourly_stats.read()
