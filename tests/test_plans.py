"""Test batch job validation, idempotency and failure recovery."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from runlore.errors import IntegrityError, MissingInputError, TableBusyError
from runlore.operators.chunking import page_chunks
from runlore.operators.embedding import make_custom_embedder
from runlore.plans import ingest, knowledge_base
from runlore.plans.knowledge_base import PageChunks
from runlore.queries.indexing import index_repair_feed
from runlore.sources.tables import read_table, read_tables, require_row_count
from runlore.sources.versions import VersionLog
from tests.support import at, data_dir, table, collect_sorted_tuples

ENTRY_COLUMNS = ("source_file", "chunk_index", "content")


@pytest.fixture
def embedded(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def counting(workspace, embedded):
    """Return a workspace whose embedder counts input texts in the `embedded` accumulator."""

    def embed_texts(texts):
        embedded.add(len(texts))
        return [[len(text)] for text in texts]

    return replace(
        workspace, embedder=make_custom_embedder("lengths", 1, lambda: embed_texts)
    )


def _make_jobs_df(spark, *names):
    rows = [
        {"job_id": job_id, "job_name": name}
        for job_id, name in enumerate(names, start=1)
    ]
    return table(spark, "jobs", rows, job_type="ETL")


def _make_runs_df(spark, *job_ids):
    rows = [
        {"run_id": run_id, "job_id": job_id} for run_id, job_id in enumerate(job_ids)
    ]
    return table(
        spark,
        "job_runs",
        rows,
        job_name="x",
        status="FAILED",
        error_message="disk full",
    )


def test_load_jobs_overwrites_table_only_for_valid_input(spark, workspace, caplog):
    ingest.load_jobs(workspace, _make_jobs_df(spark, "a", "b"))
    assert "exists already" not in caplog.text
    assert collect_sorted_tuples(
        ingest.load_jobs(workspace, _make_jobs_df(spark, "c")), "job_name"
    ) == [("c",)]
    assert "exists already" in caplog.text
    with pytest.raises(IntegrityError, match="job_name"):
        ingest.load_jobs(workspace, _make_jobs_df(spark, "d", None))
    assert collect_sorted_tuples(workspace.jobs.read(), "job_name") == [("c",)]


def test_row_count_mismatch_raises(spark):
    with pytest.raises(IntegrityError, match="holds 3 rows where 4"):
        require_row_count(spark.range(3), 4, "numbers")


def test_invalid_records_are_counted_and_quarantined_unchanged(
    spark, workspace, awkward_dir, caplog
):
    records_df, jobs_df = read_tables(spark, awkward_dir, "run_records", "jobs")
    rejected_df = ingest.quarantine_records(workspace, records_df, jobs_df)
    assert rejected_df.drop("reasons").exceptAll(records_df).isEmpty()
    ingest.load_runs(workspace, records_df, jobs_df)
    assert f"Left out {rejected_df.count()} invalid records" in caplog.text


def test_merge_is_idempotent_and_import_resets_history(spark, workspace, awkward_dir):
    runs_df, records_df, jobs_df = read_tables(
        spark, awkward_dir, "job_runs", "run_records", "jobs"
    )
    ingest.import_runs(workspace, runs_df)
    snapshots = []
    for _ in range(2):
        history = ingest.get_or_create_history(workspace)
        history.merge(records_df, jobs_df)
        snapshots.append(
            (history.table.versions.latest(), collect_sorted_tuples(history.read()))
        )
    assert (
        snapshots[0] == snapshots[1]
        and ingest.read_current_runs(workspace).count() > runs_df.count()
    )
    ingest.import_runs(workspace, _make_runs_df(spark, 1))
    assert ingest.read_current_runs(workspace).count() == 1


def test_setup_preserves_rows_and_properties_and_requires_change_tracking(
    spark, workspace, awkward_dir
):
    chunks_df = read_table(spark, awkward_dir, "kb_chunks")
    table_name = workspace.chunks.name
    knowledge_base.set_up_workspace(workspace)
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('steward' = 'ops')")
    workspace.chunks.overwrite(chunks_df)
    knowledge_base.set_up_workspace(workspace)
    assert collect_sorted_tuples(workspace.chunks.read()) == collect_sorted_tuples(
        chunks_df
    )
    assert workspace.chunks.stored_properties()["steward"] == "ops"
    assert (
        spark.catalog.getTable(table_name).description
        and Path(workspace.documents).is_dir()
    )

    spark.sql(
        f"ALTER TABLE {table_name} UNSET TBLPROPERTIES ('runlore.changeTracking')"
    )
    with pytest.raises(IntegrityError, match="changeTracking"):
        knowledge_base.set_up_workspace(workspace)


def test_each_stage_validates_its_inputs(workspace):
    with pytest.raises(MissingInputError, match="not been set up"):
        knowledge_base.build_chunk_table(workspace)
    knowledge_base.set_up_workspace(workspace)
    Path(workspace.documents, "notes.txt").write_text("not a page")
    with pytest.raises(MissingInputError, match=r"no \.md file"):
        knowledge_base.build_chunk_table(workspace)
    Path(workspace.documents, "empty.md").touch()
    knowledge_base.index_folder(workspace)
    with pytest.raises(MissingInputError, match="not ready"):
        workspace.index.searchable()


@pytest.mark.parametrize("chunk_ids", [["a", "a"], ["a", None]])
def test_index_build_rejects_duplicate_or_null_keys(spark, workspace, chunk_ids):
    with pytest.raises(IntegrityError, match="chunk_id"):
        workspace.index.build(
            table(spark, "kb_chunks", [{"chunk_id": c} for c in chunk_ids])
        )
    assert not workspace.index.table.exists()


def test_reindexing_embeds_only_changed_chunks(counting, embedded, caplog):
    caplog.set_level(logging.INFO, "runlore")
    docs_dir = Path(counting.documents)
    docs_dir.mkdir()
    for name, text in {
        "same.md": "a" * 2000,
        "cut.md": "b" * 2000,
        "gone.md": "c",
    }.items():
        (docs_dir / name).write_text(text)
    knowledge_base.index_folder(counting)
    initial_df = counting.index.read()
    assert embedded.value == 7 and "3 files into 7 chunks, 2.3 per file" in caplog.text

    (docs_dir / "cut.md").write_text("b" * 900)
    (docs_dir / "gone.md").unlink()
    knowledge_base.index_folder(counting)
    assert collect_sorted_tuples(
        counting.index.read(), *ENTRY_COLUMNS
    ) == collect_sorted_tuples(counting.chunks.read(), *ENTRY_COLUMNS)
    assert (embedded.value, counting.index.read().count(), initial_df.count()) == (
        8,
        5,
        7,
    )


def test_sync_from_feed_is_idempotent(spark, counting, embedded, awkward_dir):
    chunks_df, feed_df = read_tables(spark, awkward_dir, "kb_chunks", "chunk_feed")
    index = counting.index
    index.build_if_absent(chunks_df)
    initial_embed_count = embedded.value
    assert index.sync_from_feed(feed_df) > 0
    first_sync_rows = collect_sorted_tuples(index.read())
    index.build_if_absent(chunks_df)
    assert (
        index.sync_from_feed(feed_df) == 0
        and collect_sorted_tuples(index.read()) == first_sync_rows
    )
    upserted_df = index.read().filter("commit_version > 0 AND content != ''")
    assert embedded.value - initial_embed_count == upserted_df.count()


def test_task_retries_do_not_drop_or_duplicate_entries(spark, workspace):
    def flaky_embed(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return [[1.0]] * len(texts)

    chunks_df = read_table(spark, data_dir("sf0.01"), "kb_chunks")
    index = replace(
        workspace, embedder=make_custom_embedder("flaky", 1, lambda: flaky_embed)
    ).index
    assert index.sync_with(chunks_df) == chunks_df.count()
    assert collect_sorted_tuples(index.read(), "chunk_id") == collect_sorted_tuples(
        chunks_df, "chunk_id"
    )


def test_concurrent_sync_is_rejected(spark, workspace):
    with workspace.index.table.lease(), pytest.raises(TableBusyError):
        workspace.index.sync_from_feed(table(spark, "chunk_feed", []))


def test_reindexing_recovers_from_failure_between_table_and_index_writes(
    spark, counting, embedded
):
    pages = [
        {"file_name": n, "content": "a" * 2000}
        for n in ("cut.md", "gone.md", "same.md")
    ]
    edit_rows = [
        {"file_name": "cut.md", "content": "a" * 900},
        {"file_name": "gone.md"},
    ]
    edits_df = table(spark, "kb_file_edits", edit_rows, edit_id=1)
    chunk_table = PageChunks(spark, counting.path("pages"))
    index = counting.index
    chunk_table.start_from(table(spark, "kb_files", pages))
    index.build(chunk_table.read())
    chunk_table.apply(edits_df)
    for _ in range(2):
        chunk_table.merge(edits_df, index)
        assert collect_sorted_tuples(
            index.read(), *ENTRY_COLUMNS
        ) == collect_sorted_tuples(chunk_table.read(), *ENTRY_COLUMNS)
        assert (index.read().count(), embedded.value) == (5, 9 + 1)


def test_refresh_picks_up_new_runs_and_recovers_from_interruption(spark, workspace):
    jobs_df = _make_jobs_df(spark, "Night Load", "_hidden", "too long " * 30)
    export = knowledge_base.refresh(workspace, jobs_df, _make_runs_df(spark), at())
    assert (export.written, export.failed) == (2, 1)
    probes_df = table(
        spark, "probe_searches", [{"probe_id": 1, "query_text": "disk full"}]
    )

    runs_df = _make_runs_df(spark, 1, 1, 2)
    knowledge_base.publish_reports(workspace, jobs_df, runs_df, at())
    knowledge_base.build_chunk_table(workspace)
    (interrupted_audit,) = knowledge_base.audit_refresh(workspace).collect()
    assert interrupted_audit.total_runs == 0 and interrupted_audit.stale_chunks > 0
    assert not knowledge_base.probe_index(workspace, probes_df).isEmpty()

    knowledge_base.refresh(workspace, jobs_df, runs_df, at())
    (audit,) = knowledge_base.audit_refresh(workspace).collect()
    report = Path(workspace.documents, "night_load__1.md").read_text()
    assert (audit.total_runs, audit.report_chars, audit.stale_chunks) == (
        2,
        len(report),
        0,
    )


def test_audit_ignores_statistics_quoted_in_job_description(spark, workspace):
    quoted_report = "## Run Statistics\n\n| Metric | Value |\n|---|---|\n| Total Runs       | 999 |\n"
    jobs_df = table(
        spark,
        "jobs",
        [{"job_id": 1, "description": quoted_report}],
        job_name="a",
        job_type="ETL",
    )
    knowledge_base.refresh(workspace, jobs_df, _make_runs_df(spark, 1), at())
    assert knowledge_base.audit_refresh(workspace).first().total_runs == 1


def test_file_listing_includes_all_files(workspace):
    Path(workspace.documents).mkdir()
    for size in range(100):
        Path(workspace.documents, f"{size:02}.md").write_text("x" * size)
    listing_df = knowledge_base.save_file_listing(workspace)
    assert collect_sorted_tuples(listing_df) == [
        (f"{size:02}.md", size) for size in range(100)
    ]


def test_change_feed_replays_every_version_and_recovers_from_interruption(
    spark, workspace, monkeypatch
):
    files_by_day = [
        {"same.md": "a" * 900, "cut.md": "b" * 1500, "gone.md": "c"},
        {"same.md": "a" * 900, "cut.md": "b" * 900, "new.md": "d"},
        {"same.md": "a" * 900, "gone.md": "back"},
    ]
    chunk_table = workspace.chunks
    original_publish = VersionLog.publish
    snapshots = []
    knowledge_base.set_up_workspace(workspace)

    def commit(day):
        files = [
            {"file_name": name, "content": text}
            for name, text in files_by_day[day].items()
        ]
        chunk_table.overwrite(
            page_chunks(table(spark, "kb_files", files), at(days=day))
        )

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped")

    for day in range(2):
        commit(day)
        snapshots.append(collect_sorted_tuples(chunk_table.read()))
    workspace.index.sync_from_feed(chunk_table.feed())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionLog, "publish", publish_then_fail)
        commit(2)
    commit(2)
    snapshots.append(collect_sorted_tuples(chunk_table.read()))

    feed_rows = collect_sorted_tuples(chunk_table.feed())
    replayed = set()
    for version, snapshot in enumerate(snapshots, start=1):
        changes = {row[:7]: row[7] for row in feed_rows if row[8] == version}
        replayed -= {
            row
            for row, change_type in changes.items()
            if change_type in ("delete", "update_preimage")
        }
        replayed |= {
            row
            for row, change_type in changes.items()
            if change_type in ("insert", "update_postimage")
        }
        assert replayed == set(snapshot)
    assert [
        sum(row[8] == version for row in feed_rows) for version in (1, 2, 3, 4)
    ] == [6, 5, 4, 0]
    commit_times = [ts for _, ts in sorted({row[8:] for row in feed_rows})]
    assert len(commit_times) == 3 and commit_times == sorted(commit_times)

    workspace.index.sync_from_feed(chunk_table.feed(since=3))
    synced_rows = collect_sorted_tuples(
        workspace.index.read(), *ENTRY_COLUMNS, "embedding"
    )
    workspace.index.build(chunk_table.read())
    assert synced_rows == collect_sorted_tuples(
        workspace.index.read(), *ENTRY_COLUMNS, "embedding"
    )
    spark.sql(
        f"ALTER TABLE {chunk_table.name} UNSET TBLPROPERTIES ('runlore.changeTracking')"
    )
    with pytest.raises(IntegrityError, match="changeTracking"):
        commit(0)


def test_repair_feed_updates_stale_index(spark, workspace, awkward_dir):
    chunks_df, stale_index_df = read_tables(spark, awkward_dir, "kb_chunks", "kb_index")
    workspace.index.build(stale_index_df.selectExpr("*", "string(NULL) AS source_file"))
    workspace.index.sync_from_feed(index_repair_feed(spark, awkward_dir))
    columns = "chunk_id", "content"
    assert collect_sorted_tuples(
        workspace.index.read(), *columns
    ) == collect_sorted_tuples(chunks_df, *columns)
