"""Tests for document I/O, keyed tables, and single-writer commits."""

import os
import socket
import subprocess
import sys
import tempfile
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException

from runlore.errors import DocumentWriteError, MissingInputError, TableBusyError
from runlore.frames import create_local_dataframe
from runlore.session import get_shared_dir
from runlore.sources import documents
from runlore.sources.documents import list_documents, write_documents
from runlore.sources.keyed_table import KeyedTable
from runlore.sources.storage import Folder
from runlore.sources.versions import VersionLog
from tests.support import settings, collect_shuffle_stats, collect_sorted_tuples

DOCUMENT_SCHEMA = "file_name string, content string"


def test_write_documents_overwrites_only_matching_files(spark, tmp_path):
    folder = tmp_path / "a folder%20#1"
    (folder / "nested.md").mkdir(parents=True)
    (folder / "other.md").write_bytes(b"caf\xe9")
    (folder / "page.md").write_text("an older and longer text")
    for _ in range(2):
        write_documents(
            create_local_dataframe(spark, [("page.md", "né\r\n")], DOCUMENT_SCHEMA),
            str(folder),
        )
    listing = list_documents(spark, str(folder))
    assert collect_sorted_tuples(listing.read()) == [
        ("other.md", 4, "caf\ufffd"),
        ("page.md", 5, "né\r\n"),
    ]
    assert collect_sorted_tuples(listing.sizes()) == [("other.md", 4), ("page.md", 5)]


def test_write_documents_attempts_all_rows_and_reports_failures(spark, tmp_path):
    folder = tmp_path / "pages"
    (folder / "taken.md" / "child").mkdir(parents=True)
    invalid_names = ["../escape.md", "..", "", None, "nul\0.md", "é" * 128, "taken.md"]
    invalid_names += [f"no/{n}.md" for n in range(53)]
    valid_names = ["a.md.gz", "x" * 255]
    documents_df = create_local_dataframe(
        spark, [(name, "t") for name in invalid_names + valid_names], DOCUMENT_SCHEMA
    )
    result = write_documents(documents_df, str(folder))
    assert (result.written, result.failed) == (2, 60)
    assert sorted(os.listdir(folder)) == ["a.md.gz", "taken.md", "x" * 255]
    assert (
        os.listdir(tmp_path) == ["pages"] and (folder / "a.md.gz").read_bytes() == b"t"
    )
    with pytest.raises(DocumentWriteError, match=f"60 file.*{result.failure_table}"):
        result.raise_on_failure()
    assert {
        name
        for name, _ in collect_sorted_tuples(spark.read.parquet(result.failure_table))
    } == set(invalid_names)


def test_list_documents_paginates_remote_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "NAMES_PER_PAGE", 40)
    (tmp_path / "nested").mkdir()
    for i in range(100):
        (tmp_path / f"{i:02}.md").touch()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./pages", tmp_path.as_uri())
    listing = list_documents(spark, "viewfs://remote/pages")
    assert collect_sorted_tuples(listing.names) == [(f"{i:02}.md",) for i in range(100)]


def test_writes_and_reads_on_filesystem_without_rename(tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "BYTES_PER_BATCH", 3)
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    filesystem.create_dir("bucket")
    for name in "abc":
        assert documents._try_write(filesystem, "bucket", name, name * 2) is None
    batches = documents._read_files(filesystem, "bucket", list("abc"))
    assert [batch["content"].to_pylist() for batch in batches] == [["aa", "bb"], ["cc"]]


def test_shared_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "local[2]"
    assert get_shared_dir(session).startswith(str(tmp_path))
    session.sparkContext.master = "yarn"
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_dir(session) == "hdfs:///shared"


def test_list_documents_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(MissingInputError):
        list_documents(spark, f"{tmp_path}/absent")


@pytest.fixture
def store(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "key int, revision int", ["key"])


def _make_changes_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, revision int, deleted boolean")


def test_upsert_results_are_consistent_across_compaction(spark, store):
    expected = dict.fromkeys(range(24), 0)
    store.replace(_make_changes_df(spark, *((key, 0, False) for key in expected)))
    initial_df, bases = store.read(), set()
    for revision in range(1, 7):
        upserted_key = revision - 1
        deleted_key = revision + 1
        store.upsert(
            _make_changes_df(
                spark, (upserted_key, revision, False), (deleted_key, revision, True)
            )
        )
        expected[upserted_key] = revision
        del expected[deleted_key]
        assert collect_sorted_tuples(store.read()) == sorted(expected.items())
        bases.add(store.state().base)
    assert initial_df.count() == 24 and 1 < len(bases) < 6

    late_revisions = {7: 5, 6: 9, 0: 1, 1: 9, 99: 0}
    late_df = _make_changes_df(
        spark, *((key, revision, False) for key, revision in late_revisions.items())
    )
    accepted = collect_sorted_tuples(
        store.newer(late_df, "revision"), "key", "is_stored"
    )
    assert accepted == [(1, True), (6, False), (99, False)]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(_make_changes_df(spark, (1, 1, False)))
    failing_key_expr = "int(if(id = 99, raise_error('stopped'), id)) AS key"
    for write in (store.replace, store.upsert):
        with pytest.raises(PySparkException, match="stopped"), store.lease():
            write(spark.range(100).selectExpr(failing_key_expr, "2 AS revision"))
        assert collect_sorted_tuples(store.read()) == [(1, 1)]
    with store.lease():
        store.upsert(_make_changes_df(spark, (2, 2, False)))
    assert collect_sorted_tuples(store.read()) == [(1, 1), (2, 2)]


def test_reads_and_merges_shuffle_only_incoming_rows(spark, store, monkeypatch):
    store.replace(spark.range(5000).selectExpr("int(id) AS key", "0 AS revision"))
    original_write, shuffle_stats = KeyedTable._write, []

    def spy_write(table, df, buckets):
        shuffle_stats.extend(collect_shuffle_stats(df))
        return original_write(table, df, buckets)

    monkeypatch.setattr(KeyedTable, "_write", spy_write)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 13,
    }
    with settings(spark, conf_overrides):
        for revision in (1, 2, 3):
            incoming_df = _make_changes_df(
                spark, *((revision * 100 + n, revision, False) for n in range(20))
            )
            newer_df = store.newer(incoming_df, "revision").drop("is_stored")
            shuffle_stats += collect_shuffle_stats(newer_df)
            store.upsert(newer_df)
            assert collect_shuffle_stats(store.read()) == []
    assert max(row_count for _, row_count in shuffle_stats) == 20
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("runlore_")
    ]


def test_write_conflict_raises_and_preserves_committed_rows(spark, store, monkeypatch):
    store.replace(_make_changes_df(spark, (1, 1, False)))
    original_write = KeyedTable._write

    def write_after_conflicting_commit(table, df, buckets):
        monkeypatch.undo()
        table.upsert(_make_changes_df(spark, (2, 2, False)))
        return original_write(table, df, buckets)

    monkeypatch.setattr(KeyedTable, "_write", write_after_conflicting_commit)
    with pytest.raises(TableBusyError):
        store.upsert(_make_changes_df(spark, (3, 3, False)))
    assert collect_sorted_tuples(store.read()) == [(1, 1), (2, 2)]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    barrier = threading.Barrier(6)

    def commit(version, writer):
        barrier.wait()
        version_log.publish(version, writer)
        return [writer]

    for version in range(1, 11):
        with ThreadPoolExecutor(6) as pool:
            futures = [pool.submit(commit, version, writer) for writer in "abcdef"]
        assert [f.result() for f in futures if not f.exception()] == [
            version_log.note(version)
        ]
        assert sum(isinstance(f.exception(), TableBusyError) for f in futures) == 5


def test_active_lease_rejects_other_writers(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    with version_log.lease(), pytest.raises(TableBusyError):
        with version_log.lease():
            pytest.fail("two writers at once")
    assert Folder(spark, f"{tmp_path}/_writers").names() == []


def test_stale_lease_expires(spark, tmp_path):
    lease_dir = Folder(spark, f"{tmp_path}/_writers")
    version_log = VersionLog(spark, str(tmp_path))
    with subprocess.Popen([sys.executable, "-c", ""]) as process:
        lease_dir.touch(f"{process.pid},{socket.gethostname()},x")
    with version_log.lease():
        lease_dir.touch("1,another machine,x")
    with version_log.lease(wait=True, seconds=1):
        assert (
            time.time() - lease_dir.modification_times()["1,another machine,x"] >= 0.9
        )
    assert len(lease_dir.names()) == 2


def test_lease_serializes_waiting_writers(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    critical_section = threading.Lock()

    def write(_):
        with version_log.lease(wait=True):
            assert critical_section.acquire(blocking=False)
            time.sleep(0.1)
            critical_section.release()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
