"""Tests that streams reach the same state regardless of arrival order, batching and restarts."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from runlore.plans.ingest import RunHistory
from runlore.plans.knowledge_base import PageChunks
from runlore.plans.vector_index import VectorIndex
from runlore.queries import streams_sql
from runlore.sources.keyed_table import KeyedTable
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
from tests.support import (
    assert_matches_sql,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a helper that replays a table as a stream and checks the result against reference SQL.

    Rows arrive in random order in three batches, with a stream restart for each. The second batch
    fails just after its write, so it is reprocessed on restart.
    """
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped after the write")

    def replay_and_verify(table_name, start_stream, read_result, sql):
        rows = read_stored_rows(awkward_dir, table_name)
        random.Random(5).shuffle(rows)
        for batch_index in range(3):
            source_dir = write_tables(
                tmp_path / "arrived", **{table_name: rows[batch_index::3]}
            )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                    with pytest.raises(
                        StreamingQueryException, match="stopped after the write"
                    ):
                        start_stream(
                            stream_table(spark, source_dir, table_name)
                        ).awaitTermination()
            else:
                start_stream(
                    stream_table(spark, source_dir, table_name)
                ).awaitTermination()
        assert_matches_sql(
            read_result().select(run_sql(awkward_dir, sql).column_names),
            awkward_dir,
            sql,
        )

    return replay_and_verify


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def jobs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "jobs")


def test_run_records(spark, replay, path, jobs):
    history = RunHistory(spark, path)
    sql = streams_sql.STREAM_RUN_INGEST
    replay(
        "run_records",
        lambda df: start_run_records_stream(history, df, jobs),
        history.read,
        sql,
    )


def test_file_edits(spark, replay, path, awkward_dir):
    chunks = PageChunks(spark, path)
    index = VectorIndex(spark, f"{path}_index")
    chunks.start_from(read_table(spark, awkward_dir, "kb_files"))
    sql = streams_sql.STREAM_CHUNK_TABLE
    replay(
        "kb_file_edits",
        lambda df: start_file_edits_stream(chunks, df, index),
        chunks.read,
        sql,
    )
    columns = ("chunk_id", "content")
    assert collect_sorted_tuples(index.read(), *columns) == collect_sorted_tuples(
        chunks.read(), *columns
    )


def test_chunk_feed(spark, replay, path, awkward_dir):
    index = VectorIndex(spark, path)
    index.build(read_table(spark, awkward_dir, "kb_chunks"))
    sql = streams_sql.STREAM_VECTOR_INDEX
    replay("chunk_feed", lambda df: start_chunk_feed_stream(index, df), index.read, sql)


def test_job_stats(spark, replay, path):
    stats = StreamingJobStats(spark, path)
    replay("job_runs", stats.follow, stats.read, streams_sql.STREAM_JOB_STATS)


def test_failure_alerts(spark, replay, path, jobs):
    alerts = FailureAlerts(spark, path)
    sql = streams_sql.STREAM_FAILURE_ALERTS
    replay("job_runs", lambda df: alerts.follow(df, jobs), alerts.read, sql)


def test_hourly_requests(spark, replay, path):
    hourly_requests = StreamingHourlyRequests(spark, path)
    replay(
        "request_log",
        hourly_requests.follow,
        hourly_requests.read,
        streams_sql.STREAM_HOURLY_REQUESTS,
    )
    assert any(Path(path).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_concurrent_stream_starts_restore_spark_conf(
    spark, empty_dir, path, monkeypatch
):
    start_called = threading.Event()

    def slow_start(writer, **options):
        start_called.set()
        time.sleep(3)

    monkeypatch.setattr(DataStreamWriter, "start", slow_start)
    original_conf = spark.conf.getAll
    runs_df = stream_table(spark, empty_dir, "job_runs")
    stats = StreamingJobStats(spark, path)
    with ThreadPoolExecutor(1) as pool:
        first_start = pool.submit(stats.follow, runs_df)
        assert start_called.wait(60)
        stats.follow(runs_df)
        first_start.result()
    assert spark.conf.getAll == original_conf


def test_processing_time_trigger_updates_stats_after_each_batch(spark, tmp_path, path):
    def append_run(run_id):
        run = {"run_id": run_id, "job_id": 1, "job_name": "a", "status": "SUCCESS"}
        return write_tables(tmp_path / "arrived", job_runs=[run])

    stats = StreamingJobStats(spark, path)
    query = stats.follow(
        stream_table(spark, append_run(1), "job_runs"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert stats.read().first().total_runs == 1
        append_run(2)
        query.processAllAvailable()
        assert stats.read().first().total_runs == 2
    finally:
        query.stop()
